"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Candidate pairs come from count-vector R-trees (``count_tree``). A tree over the whole corpus would not fit in
one task, so the shingle sets are first partitioned into *cells* such that every similar pair shares a cell:

1. Identical sets are deduplicated and represented by their smallest document id.
2. Similar sets share tokens in their *prefixes* (their rarest shingles). Each token maps to the cell of the
   smallest document id containing it, so near-duplicates are grouped in a few cells rather than once per token.
3. A set skips cells that only a few of its tokens map to; its prefix is extended to compensate.
4. In an oversized cell, sets within half the maximum distance of the centre form a *clique*. Jaccard distance
   is a metric, so all pairs in a clique are similar and their links can be counted without comparing them.
5. Large cells are split into chunks of bounded size. Each pair of chunks, unless both belong to the same
   clique, forms a *tile* that is processed independently.

A tile indexes one chunk, probes it with the other and verifies the candidates. It returns one row per document
rather than per pair, and Spark merges the connected components across tiles. Most documents share no cell with
another; a Bloom filter drops their texts before any shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.columns import quoted
from marketloom.llm.bloom import BlockedBloomFilter
from marketloom.llm.count_tree import (
    CountTree,
    SimilarityVerifier,
    count_vector,
    find_majority_tokens,
)
from marketloom.llm.shingles import SimilarityCriteria, fingerprint
from marketloom.llm.tasks import (
    BroadcastModel,
    rows_to_batches,
    select_texts_with_ids,
    lengths_to_offsets,
    batches_to_rows,
    text_blocks,
)
from marketloom.operators.dedupe import first_per_key
from marketloom.operators.graph import connected_components
from marketloom.operators.joins import lookup_join
from marketloom.runtime.execution import get_task_count
from marketloom.runtime.scratch import (
    materialize,
    release_materialized,
    shuffle_cleanup,
)

CHUNK_SETS, CHUNK_SHINGLES = 256, 1 << 20
CENTRE_SAMPLE_SIZE = 15
# At most this many frequent shingles are broadcast and sorted last when building prefixes.
# Which ones are selected affects only the cost of the join, never its result.
MAX_FREQUENT, MIN_FREQUENCY = 500_000, 8
COUNTING_BYTES = 8 << 20
LINKS_SCHEMA = pa.schema([(name, pa.int64()) for name in ("doc_id", "root", "links")])
NEAR_CENTRE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "cell", "copies")]
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityCriteria = SimilarityCriteria(),
    *,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every document.

    Similar documents are linked. ``n_links`` counts a document's matches, including exact duplicates, and
    ``component_id`` is the smallest id in its connected component. Texts that are null or contain no words have
    no shingles and no links. Rows with a null id are dropped. Rows are deduplicated by id; if an id has several
    different texts, one is chosen deterministically.
    """
    texts = select_texts_with_ids(docs)
    with shuffle_cleanup(docs.sparkSession):
        profiles = materialize(_build_set_profiles(texts, similarity))
        unique_docs = first_per_key(
            profiles.drop("prefix"), ["doc_id"], ["fingerprint"]
        )
        sets = unique_docs.where(F.col("size") > 0).groupBy(
            "fingerprint", "size", "spare"
        )
        sets = materialize(
            sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        assignments = materialize(_assign_cells(profiles, sets))
        candidates = materialize(_filter_candidate_texts(assignments, texts))
        cliques = materialize(
            _assign_cliques(
                assignments.where(F.col("sets") > chunk_sets), candidates, similarity
            )
        )
        tiles = _assign_tiles(
            assignments.join(cliques.drop("copies"), "doc_id", "left"),
            candidates,
            chunk_sets,
        )
        links = materialize(
            _join_tiles(tiles, similarity).union(_build_clique_links(cliques))
        )
        release_materialized(candidates)

    components = connected_components(links.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = (
        links.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(components, "doc_id")
    )
    clusters = sets.join(link_counts, "doc_id", "left").select(
        "fingerprint",
        F.coalesce("component", "doc_id").alias("component"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
    )
    return lookup_join(
        unique_docs, clusters.where(F.col("links") > 0), ["fingerprint"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("links").alias("n_links"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Only possible duplicates are shuffled; a Bloom filter on their ids lets other rows bypass the shuffle.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    docs = docs.where(F.isnotnull("doc_id"))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    drop_ids = materialize(
        clusters.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    candidate_ids = drop_ids.union(
        materialize(
            rows.groupBy("doc_id").count().where(F.col("count") > 1).drop("count")
        )
    )
    bloom = BlockedBloomFilter(candidate_ids, "doc_id", candidate_ids.count())
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduped = (
        bloom.possible_hits(rows)
        .withColumn("number", row_number)
        .where(F.col("number") == 1)
        .drop("number")
    )
    return (
        bloom.certain_misses(rows)
        .union(deduped.join(drop_ids, "doc_id", "left_anti"))
        .select("row.*")
    )


def _find_frequent_shingles(
    texts: DataFrame, similarity: SimilarityCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of frequent shingles and their counts, summed over the blocks in which they repeat."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch["text"], COUNTING_BYTES):
                keys, counts = np.unique(
                    np.concatenate(list(map(similarity.shingles, block))),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "token": keys[counts > 1].view(np.int64),
                        "count": counts[counts > 1],
                    }
                )

    counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "token long, count long"
    )
    totals = (
        counts.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= MIN_FREQUENCY)
    )
    frequent = totals.orderBy(F.desc("count"), "token").limit(MAX_FREQUENT).toArrow()
    keys = frequent["token"].to_numpy().view(np.uint64)
    return np.sort(keys), frequent["count"].to_numpy()[np.argsort(keys)]


def _build_set_profiles(texts: DataFrame, similarity: SimilarityCriteria) -> DataFrame:
    """Compute each row's shingle set size, fingerprint, prefix and number of prefix tokens that can be skipped."""
    broadcast = BroadcastModel(
        texts.sparkSession, _find_frequent_shingles(texts, similarity)
    )

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        keys, counts = broadcast.value
        if len(keys):
            indices = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
            shingles = shingles[
                np.argsort(counts[indices] * (keys[indices] == shingles), kind="stable")
            ]
        return shingles[: similarity.prefix_length(len(shingles))].view(np.int64)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch["text"]):
                sets = [similarity.shingles(text) for text in block]
                prefixes = [get_prefix(shingles) for shingles in sets]
                offsets = lengths_to_offsets(
                    [len(tokens) for tokens in prefixes]
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "fingerprint": [fingerprint(shingles) for shingles in sets],
                        "size": [len(shingles) for shingles in sets],
                        "spare": [
                            similarity.spare_tokens(len(shingles)) for shingles in sets
                        ],
                        "prefix": pa.ListArray.from_arrays(
                            offsets, np.concatenate(prefixes)
                        ),
                    }
                )

    return texts.mapInArrow(
        profile_batches,
        "doc_id long, fingerprint binary, size long, spare long, prefix array<long>",
    )


def _assign_cells(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set and shared cell, with the cell's number of ``sets`` and the set's ``earlier`` cells."""
    tokens = profiles.select("doc_id", F.explode("prefix").alias("token"))
    token_cells = tokens.groupBy("token").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("holders")
    )
    token_cells = materialize(token_cells.where(F.col("holders") > 1).drop("holders"))
    counts = (
        tokens.join(token_cells, "token")
        .groupBy("doc_id", "cell")
        .count()
        .join(sets, "doc_id")
    )

    doc_window = Window.partitionBy("doc_id")
    count_window = doc_window.orderBy("count", F.desc("cell")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    required = counts.withColumn("skipped", F.sum("count").over(count_window)).where(
        F.col("skipped") > F.col("spare")
    )
    earlier = F.collect_list("cell").over(
        doc_window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = materialize(
        required.select(
            "doc_id", "fingerprint", "copies", "size", "cell", earlier.alias("earlier")
        )
    )

    cells = (
        assignments.groupBy("cell")
        .agg(F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
    )
    return lookup_join(assignments, cells, ["cell"], "inner")


def _filter_candidate_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter texts to the assigned documents without a shuffle. The Bloom filter may keep false positives."""
    return BlockedBloomFilter(assignments, "doc_id", assignments.count()).possible_hits(
        texts
    )


def _assign_cliques(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityCriteria
) -> DataFrame:
    """Assign a ``clique`` to each set that is close to the centre of one of its cells.

    Any set is a valid centre. The majority tokens of a small sample of members make an effective one.
    """

    def compute_centre(members: pa.Table) -> pa.Table:
        sets = [similarity.shingles(text or "") for text in members["text"].to_pylist()]
        return pa.table(
            {
                "cell": members["cell"][:1],
                "centre": [find_majority_tokens(sets).tobytes()],
            }
        )

    def filter_near_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int]]:
        for doc_id, cell, copies, text, expected_fingerprint, centre in batches_to_rows(
            batches
        ):
            shingles = similarity.shingles(text or "")
            if fingerprint(shingles) == expected_fingerprint and similarity.is_halfway(
                shingles, np.frombuffer(centre, np.uint64)
            ):
                yield doc_id, cell, copies

    cell_texts = _filter_candidate_texts(assignments, texts).join(assignments, "doc_id")
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("fingerprint"))
    sample = cell_texts.select("cell", "text", row_number.alias("turn")).where(
        F.col("turn") <= CENTRE_SAMPLE_SIZE
    )
    centres = sample.groupBy("cell").applyInArrow(
        compute_centre, "cell long, centre binary"
    )
    with_centres = lookup_join(cell_texts, centres, ["cell"]).select(
        *NEAR_CENTRE_SCHEMA.names, "text", "fingerprint", "centre"
    )
    near_centre = with_centres.mapInArrow(
        lambda batches: rows_to_batches(
            filter_near_centre(batches), NEAR_CENTRE_SCHEMA
        ),
        from_arrow_schema(NEAR_CENTRE_SCHEMA),
    )
    return near_centre.groupBy("doc_id", "copies").agg(F.min("cell").alias("clique"))


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    links = lookup_join(cliques, totals, ["clique"]).selectExpr(
        "doc_id", "root", "total - copies AS links"
    )
    return links.where(F.col("links") > 0)


def _assign_tiles(
    assignments: DataFrame, texts: DataFrame, chunk_sets: int
) -> DataFrame:
    """Replicate each set to every tile where it is ``indexed`` or ``probing``, and partition tiles round-robin.

    A cell's first ``fringe`` chunks are paired with all its chunks. The rest hold its largest clique and are
    paired only with the fringe chunks.
    """
    in_core = F.coalesce(F.col("clique") == F.col("core"), F.lit(False))

    def count_chunks(condition: Column) -> Column:
        set_count = F.count_if(condition)
        shingle_count = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                set_count / chunk_sets,
                F.least(shingle_count / CHUNK_SHINGLES, set_count),
            )
        )

    cores = (
        assignments.dropna(subset="clique")
        .groupBy("cell")
        .agg(F.mode("clique", deterministic=True).alias("core"))
    )
    cells = lookup_join(assignments, cores, ["cell"]).groupBy("cell", "core")
    cells = materialize(
        cells.agg(
            count_chunks(~in_core).alias("fringe"), count_chunks(in_core).alias("inner")
        )
    )

    doc_hash = F.xxhash64("doc_id")
    fringe = F.col("fringe")
    inner = F.col("inner")
    other_chunk = F.col("other")
    chunk = F.when(in_core, fringe + F.pmod(doc_hash, inner)).otherwise(
        F.pmod(doc_hash, fringe)
    )
    low = F.least(chunk, other_chunk)
    high = F.greatest(chunk, other_chunk)
    tile = F.struct("cell", (high * fringe + low).alias("number"))
    roles = (chunk <= other_chunk).alias("indexed"), (chunk >= other_chunk).alias(
        "probing"
    )
    num_partitions = get_task_count(assignments.sparkSession)
    return (
        lookup_join(assignments, cells.where(fringe > 0), ["cell"], "inner")
        .join(texts, "doc_id")
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_core, fringe).otherwise(fringe + inner) - 1
                )
            ),
        )
        .select(
            tile.alias("tile"),
            "doc_id",
            "text",
            "fingerprint",
            "copies",
            "earlier",
            "clique",
            *roles,
        )
        .repartitionById(
            num_partitions,
            F.pmod(F.hash("tile.cell") + F.col("tile.number"), num_partitions).cast(
                "int"
            ),
        )
        .sortWithinPartitions("tile")
    )


def _join_tiles(tiles: DataFrame, similarity: SimilarityCriteria) -> DataFrame:
    """Join each tile, returning the tile-local component ``root`` and ``links`` count of every matched set."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_groups = groupby(batches_to_rows(batches), itemgetter(0))
        return rows_to_batches(
            (link for _, rows in tile_groups for link in _join_tile(rows, similarity)),
            LINKS_SCHEMA,
        )

    return tiles.mapInArrow(join_partition, from_arrow_schema(LINKS_SCHEMA))


def _join_tile(
    rows: Iterable[tuple], similarity: SimilarityCriteria
) -> Iterator[tuple[int, int, int]]:
    members = {}
    for _, doc_id, text, expected_fingerprint, *metadata in rows:
        if (
            doc_id not in members
            and fingerprint(shingles := similarity.shingles(text or ""))
            == expected_fingerprint
        ):
            members[doc_id] = shingles, *metadata
    sets, copies, earlier_cells, cliques, indexed, probing = zip(
        *members.values(), strict=True
    )
    doc_ids = np.array(list(members))
    copies = np.array(copies)
    is_self_join = indexed == probing
    indexed = np.flatnonzero(indexed)
    probing = np.flatnonzero(probing)

    points = np.stack(list(map(count_vector, sets)))
    verifier = SimilarityVerifier(sets)
    handled = _is_handled_elsewhere(earlier_cells, cliques)
    candidates = CountTree(points[indexed]).candidates(
        points[probing], similarity.min_percent
    )
    roots = doc_ids.copy()
    links = np.zeros(len(doc_ids), np.int64)
    for probe, hits in zip(probing, candidates, strict=True):
        to_verify = indexed[hits]
        to_verify = to_verify[
            ~handled[probe, to_verify] & ((to_verify < probe) | (not is_self_join))
        ]
        if len(to_verify) and len(
            matches := verifier.similar(probe, to_verify, similarity.min_percent)
        ):
            links[probe] += copies[matches].sum()
            links[matches] += copies[probe]
            min_root, *other_roots = sorted({roots[probe], *roots[matches].tolist()})
            for root in other_roots:
                roots[roots == root] = min_root
    return zip(
        doc_ids[links > 0].tolist(),
        roots[links > 0].tolist(),
        links[links > 0].tolist(),
        strict=True,
    )


def _is_handled_elsewhere(
    earlier_cells: tuple[list[int], ...], cliques: tuple[int | None, ...]
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets already covered by a shared clique or earlier cell."""
    members_by_group = defaultdict(list)
    handled = np.zeros((len(earlier_cells), len(earlier_cells)), bool)
    for member, (cells, clique) in enumerate(zip(earlier_cells, cliques, strict=True)):
        for group_key in cells if clique is None else [*cells, ("clique", clique)]:
            members_by_group[group_key].append(member)
    for members in members_by_group.values():
        if len(members) > 1:
            handled[np.ix_(members, members)] = True
    return handled

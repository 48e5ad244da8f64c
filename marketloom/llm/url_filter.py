"""URL allowlist and blocklist filtering, using only built-in Spark functions.

Each URL is expanded into a few candidate lookup keys: each parent domain with each path prefix, and the
full canonical URL. A blocked Bloom filter built from the lists discards most keys before the shuffle.
Only possible hits go on to an exact hash join, which removes the false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.operators.joins import lookup_join

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only track where a visitor came from.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)="
VERDICTS = ("allow", "block")
MAX_BROADCAST_BYTES = 16 << 20
ENTRY_OVERHEAD_BYTES = 96


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking parameters are
    dropped, and the remaining query parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.concat(
        F.nullif(host, F.lit("")),
        F.rtrim(extract_path(url), F.lit("/")),
        F.lit("?"),
        query,
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    *,
    bits_per_entry: float = BITS_PER_KEY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict)`` for every row of ``pages``, including duplicates.

    A ``(host, path, verdict)`` row of ``rules`` matches its host and all subdomains, if its path is a prefix
    of the URL's. The longest rule takes precedence, then the longer host, then ``block``. An unmatched URL has
    a null ``rule``; it is blocked if its canonical form equals that of a ``url`` in ``blocklist``, else allowed.

    A null URL or one without ``://`` has an empty host and path, and is allowed. A rule without a path
    covers its whole host; one without a host or a valid verdict is ignored. Other columns are not read.
    """
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    entries = _entries(rules, blocklist)
    num_entries, key_bytes = entries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("key")))
    ).first()
    can_broadcast = (
        2 * key_bytes + num_entries * ENTRY_OVERHEAD_BYTES <= max_broadcast_bytes
    )

    url = F.col("url")
    parsed_pages = with_columns_evaluated_once(
        pages.select("page_id", "url"), host=extract_host(url), path=extract_path(url)
    )
    keys = (
        _candidate_rule_keys(rules)
        if blocklist is None
        else F.array_append(_candidate_rule_keys(rules), canonicalize_url(url))
    )
    probes = parsed_pages.select("url", F.explode(keys).alias("key"))
    candidates = BlockedBloomFilter(
        entries, "key", num_entries, bits_per_entry
    ).possible_hits(probes)
    matches = candidates.join(
        entries.hint("broadcast" if can_broadcast else "shuffle_hash"), "key"
    )
    best_matches = matches.groupBy("url").agg(F.max("entry").alias("entry"))
    verdict = F.coalesce("entry.verdict", F.lit("allow"))
    return lookup_join(parsed_pages, best_matches, ["url"]).select(
        *parsed_pages.columns, "entry.rule", verdict.alias("verdict")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group_index)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Hosts and canonical URLs never contain ``#``, so keys cannot collide."""
    return F.concat(host, F.lit("#"), path)


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the ``(key, entry)`` lookup table. If several entries match a URL, the maximum takes precedence."""

    def build_entries(
        df: DataFrame, key: Column, rule: Column, host: Column, verdict: Column
    ) -> DataFrame:
        priority_fields = F.length(rule).alias("length"), F.length(host).alias(
            "host_length"
        )
        entry = F.struct(*priority_fields, verdict.alias("verdict"), rule.alias("rule"))
        return df.select(key.alias("key"), entry.alias("entry"))

    host = F.col("host")
    path = F.col("path")
    null_string = F.lit(None).cast("string")
    entries = build_entries(
        rules, _rule_key(host, path), F.concat(host, path), host, F.col("verdict")
    )
    if blocklist is not None:
        entries = entries.union(
            build_entries(
                blocklist,
                canonicalize_url(F.col("url")),
                null_string,
                null_string,
                F.lit("block"),
            )
        )
    return entries.filter(F.isnotnull("key")).distinct()


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return the join keys of all rules that could match ``host`` and ``path``.

    Only the domain depths and path lengths that occur in ``rules`` are tried. Their number is bounded
    by the length of the longest rule.
    """
    depths_and_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    depths, lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in depths_and_lengths
    )
    domains = F.array_distinct(
        F.transform(depths, lambda depth: _domain_suffix(F.col("host"), depth))
    )
    lengths = F.filter(lengths, lambda length: length <= F.length("path"))
    return F.flatten(
        F.transform(
            domains,
            lambda domain: F.transform(
                lengths, lambda n: _rule_key(domain, F.left("path", n))
            ),
        )
    )


def _domain_suffix(host: Column, depth: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -depth)

"""Tests for CSV records that span chunk boundaries, using randomly generated lines."""

import random

from pyspark.sql import functions as F

from marketloom.operators import csv_records
from marketloom.operators.frames import create_literal_df
from marketloom.operators.ordering import LINES_PER_CHUNK
from marketloom.runtime.scratch import materialize
from tests.support import assert_rows

LINE_SCHEMA = "file_path string, line_no int, line_text string"


def test_record_numbering_matches_sequential_read(spark):
    rng, lines, expected = random.Random(0), [], []
    for path in map(str, range(40)):
        line_no, record_no, in_quotes = 0, -1, False
        for _ in range(rng.randint(1, 30)):
            line_no += rng.choice([1, 1, LINES_PER_CHUNK, 3 * LINES_PER_CHUNK])
            text = "".join(rng.choices('a,"', k=rng.randint(0, 3)))
            if starts_record := not in_quotes:
                record_no, first_line = record_no + 1, line_no
            in_quotes ^= text.count('"') % 2 == 1
            lines.append((path, line_no, text))
            expected.append(
                (
                    path,
                    record_no,
                    first_line,
                    line_no,
                    text,
                    starts_record and not in_quotes,
                )
            )
    assert_rows(
        csv_records.assign_lines_to_records(
            create_literal_df(spark, reversed(lines), LINE_SCHEMA)
        ),
        expected,
    )


def test_input_is_scanned_once(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "materialize", lambda df: df)
    lines_df = materialize(
        create_literal_df(
            spark, [("f", 1, 'a,"'), ("f", LINES_PER_CHUNK + 1, 'b"')], LINE_SCHEMA
        )
    )
    numbered_df = csv_records.assign_lines_to_records(
        lines_df.filter(F.col("line_no") > 0)
    )
    numbered_df.collect()
    final_plan = (
        numbered_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan

import re

import pytest
from marketloom.plans.transfer.column_types import migration_create_statements
from tests.support import at, rows, values


def test_sample_ddl_includes_required_type_lengths(spark, data_root):
    statements = values(
        migration_create_statements(spark, str(data_root / "sf0.1")), "statement"
    )
    assert statements and not re.search(
        r"(BINARY|CHAR|DECIMAL)[,)]", " ".join(statements)
    )

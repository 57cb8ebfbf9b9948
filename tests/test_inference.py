import duckdb
import pytest

from tests.support import supplied
from tillwise.ingest import ddl
from tillwise.ingest.definitions import NUMERIC, VARCHAR
from tillwise.ingest.inference import infer_profile
from tillwise.plans.schemas import generate_schema_ddl
from tillwise.sources.csv_folders import ExportFolders

# Each case is (header, values, expected SQL type, expected nullable, expected is_primary_key).
CASES = [
    ("id", ["1", "2"], "INTEGER", False, True),
    ("id", ["2", " 2"], "INTEGER", False, False),
    (" ID ", ["0", "1"], "BOOLEAN", False, True),
    ("id", ["2", "02"], "INTEGER", False, True),
    ("id", ["2", ""], "INTEGER", True, False),
    ("id", [], "TEXT", True, False),
    ("flag", ["YES", "f", "0"], "BOOLEAN", False, False),
    ("flag", ["y", "n"], VARCHAR, False, False),
    ("qty", ["2147483647", " "], "INTEGER", True, False),
    ("qty", ["-2147483648"], "BIGINT", False, False),
    ("qty", ["9223372036854775808"], VARCHAR, False, False),
    ("price", ["2", ".5", "1e3"], NUMERIC, False, False),
    ("price", ["2.5", "nan"], VARCHAR, False, False),
    ("phone", ["01199"], VARCHAR, False, False),
    ("phone", ["", ""], "TEXT", True, False),
    ("margin", ["2.5"], VARCHAR, False, False),
    ("Tax ID", ["123"], "INTEGER", False, False),
    ("day", ["2024-1-5", "25/12/2024"], "DATE", False, False),
    ("day", ["2024-02-30"], VARCHAR, False, False),
    ("at", ["2024-01-05T01:02:03", "05/01/2024 01:02:03"], "TIMESTAMP", False, False),
    ("at", ["2024-01-05", "2024-01-05 01:02:03"], VARCHAR, False, False),
    ("note", [" " + "📦" * 255], VARCHAR, False, False),
    ("note", ["x" * 256], "TEXT", False, False),
]


@pytest.fixture(scope="module")
def inferred(spark, tmp_path_factory) -> dict[str, tuple]:
    export_dir = tmp_path_factory.mktemp("cases")
    for case_index, (header, values, *_) in enumerate(CASES):
        lines = (f"{value},other\n" for value in [header, *values])
        (export_dir / f"{case_index}.csv").write_text("".join(lines), encoding="utf-8")
    exports = ExportFolders(spark, {1: str(export_dir)})
    first_columns = infer_profile(exports, exports.files).where("ordinal = 1").collect()
    return {
        row.file_name: (row.sql_type, row.nullable, row.is_primary_key)
        for row in first_columns
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_infers_type_nullability_and_primary_key_from_all_values(inferred, number):
    assert inferred[f"{number}.csv"] == CASES[number][2:]


def test_hints_and_key_headers_can_be_overridden(spark, tmp_path):
    (tmp_path / "t.csv").write_text("margin,sku\n2.5,07\n")
    exports = ExportFolders(spark, {1: str(tmp_path)})
    profile_df = infer_profile(
        exports, exports.files, hints=["sku"], key_headings=["sku"]
    )
    actual = {
        row.column_name: (row.sql_type, row.is_primary_key)
        for row in profile_df.collect()
    }
    assert actual == {"margin": (NUMERIC, False), "sku": (VARCHAR, True)}


def test_generate_schema_overwrites_existing_script(spark, tmp_path):
    (tmp_path / "B 2.csv").write_text("id,name\n5,\n")
    (tmp_path / "a.csv").write_text("x\n")
    script_path = tmp_path / "schema.sql"
    script_path.write_text("older " * 100)
    ddl.generate_schema(spark, str(tmp_path), str(script_path))
    assert script_path.read_text() == (
        "DROP TABLE IF EXISTS b_2;\nCREATE TABLE b_2 (\n"
        "    id INTEGER NOT NULL,\n    name TEXT,\n    PRIMARY KEY (id)\n);\n\n"
        "DROP TABLE IF EXISTS a;\nCREATE TABLE a (\n    x TEXT\n);\n"
    )


def test_generate_schema_handles_empty_directory(spark, tmp_path):
    assert ddl.generate_schema(
        spark, str(tmp_path), str(tmp_path / "schema.sql")
    ).isEmpty()


def test_full_export_ddl_is_idempotent_on_duckdb(spark, tmp_path):
    script_path = tmp_path / "schema.sql"
    table_count = generate_schema_ddl(
        spark, supplied("sf0.001"), str(script_path)
    ).count()
    conn = duckdb.connect().execute(script_path.read_text(encoding="utf-8") * 2)
    assert len(conn.sql("SHOW TABLES").fetchall()) == table_count > 24


def test_spark_dialect_ddl_is_idempotent_on_spark(spark, tmp_path):
    (tmp_path / "select.csv").write_text("id,Preço,at\n5,1.5,2024-01-05 01:02:03\n")
    script_path = tmp_path / "schema.sql"
    ddl.generate_schema(spark, str(tmp_path), str(script_path), "spark")
    for statement in (script_path.read_text(encoding="utf-8") * 2).split(";")[:-1]:
        spark.sql(statement)
    expected = [("id", "int"), ("preço", "decimal(18,4)"), ("at", "timestamp_ntz")]
    assert spark.table("`select`").dtypes == expected

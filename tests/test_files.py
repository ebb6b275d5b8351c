"""Tests for file I/O: CSV, JSON, Avro, Parquet layouts, seeds, spreadsheets and blobs."""

import hashlib
import json
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.plans import ingest, payments
from millrace.plans.ingest.images import image_binarize
from millrace.plans.ingest.tabular import sheet_ingest
from millrace.plans.sales.facts import EXPORT_SCHEMAS
from millrace.sources.avro import RecordSchema
from millrace.sources.delimited import read_csv, read_exports, write_csv
from millrace.sources.json_files import read_json
from millrace.sources.parquet import read_table, replace_partitions
from millrace.sources.seeds import read_seed
from millrace.sources.stores import Store
from tests.support import (
    assert_rows_equal,
    column,
    failing,
    list_data_files,
    read_records,
    run_sql,
)


def test_csv_round_trip_is_lossless(spark, frame, output):
    # Synthetic edge cases: quotes, delimiters, line endings, control characters, BOM and Unicode.
    tokens = [*"\",\\\n\r\t #'a\x00\ufeff\xe9\U0001f642", "\r\n", '""', "null"]
    rng = random.Random(2)
    texts = [None, "", *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2000)]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = frame(
        "first string, at timestamp_ntz, x double, last string",
        *((text, timestamp, rng.random(), text) for text in texts),
        (None, None, None, None),
        ("long " * 100_000, None, float("nan"), ""),
    )
    write_csv(df, output)
    assert_rows_equal(read_csv(spark, output, df.schema), df)


def test_compressed_export_is_smaller_and_round_trips(spark, frame, tmp_path):
    # Synthetic edge cases: a delimiter, quotes, line endings and an accented character.
    texts = [None, "", ' a,"b"\r\nc\xe9\n']
    df = frame("id int, text string", *enumerate(texts * 1000))
    write_csv(df, f"{tmp_path}/plain.csv")
    write_csv(df, f"{tmp_path}/packed.csv", compressed=True)
    uncompressed_size, compressed_size = (
        sum(file.stat().st_size for file in list_data_files(tmp_path / name))
        for name in ("plain.csv", "packed.csv")
    )
    assert compressed_size < uncompressed_size / 2
    assert_rows_equal(
        read_exports(spark, str(tmp_path), {"packed": df.schema})["packed"], df
    )


def test_landing_rejects_non_csv_files_and_preserves_table(spark, tmp_path, output):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(b"id;name\r\n1; x \r\n")

    def run_landing():
        schema = "id int, name string"
        return ingest.csv_to_parquet_landing(
            spark, str(input_dir), "t", schema, output, ";"
        )

    run_landing()
    assert_rows_equal(run_landing(), [(1, " x ")])
    (input_dir / "b.json").write_text("{}")
    with pytest.raises(ValueError, match="not CSV"):
        run_landing()
    assert read_records(f"{output}/raw/t") == [{"id": 1, "name": " x "}]


@pytest.mark.parametrize("content", ["id\nseven\n", "other\n7\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="a.csv"):
        read_csv(spark, str(tmp_path), "id int").collect()


def test_exports_are_loaded_as_tables_keyed_by_file_name(spark, tmp_path):
    (tmp_path / "typed.csv").write_text("id\n1\n")
    (tmp_path / "guessed.csv").write_text("x\n1.5\n")
    (tmp_path / "notes.txt").write_text("ignored")
    tables = read_exports(spark, str(tmp_path), {"typed": "id bigint"})
    types = {name: df.dtypes for name, df in tables.items()}
    assert types == {"typed": [("id", "bigint")], "guessed": [("x", "double")]}


def test_seed_schema_is_inferred_from_all_rows(spark, tmp_path):
    lines = ["\ufeffid,price,day,at,flag,late,mixed,bad_day,nothing,zip"]
    lines += ["1,1.5,2024-02-29,2024-01-01 10:00:00,true,1,1,2024-01-01,,007"] * 2000
    lines += ["-2,100.125,NULL,2024-01-01T10:00:01,FALSE,one,true,2023-02-29,Null,null"]
    (tmp_path / "seed.csv").write_text("\n".join(lines))
    seed_df = read_seed(spark, str(tmp_path), {"zip": "string"})
    assert [data_type for _, data_type in seed_df.dtypes] == (
        "bigint decimal(6,3) date timestamp_ntz boolean string string string bigint string".split()
    )
    last_row = seed_df.filter("id < 0").first()
    assert last_row[:5] == (
        -2,
        Decimal("100.125"),
        None,
        datetime(2024, 1, 1, 10, 0, 1),
        False,
    )
    assert last_row[5:] == ("one", "true", "2023-02-29", None, None)


def test_seed_reload_overwrites_existing_rows(spark, tmp_path, output):
    seed_path = tmp_path / "seed.csv"
    for content in ("n,word\n1,a\n2,b\n", "n,word\n3,abc\n3,\n"):
        seed_path.write_text(content)
        report_df = ingest.seed_load(spark, str(seed_path), "words", output)
    assert_rows_equal(
        report_df, [("n", 1, "number", 0, 1, None), ("word", 2, "text", 1, 1, 3)]
    )


def test_sheet_ingest_uses_lowest_numbered_row_as_header(frame, output):
    schema = "row_no int, cells array<string>"
    sheet_df = frame(schema, (9, [" 1", None]), (4, ["id", "full.name"]), (7, ["2"]))
    sheet_ingest(sheet_df, "people", output)
    result_df = sheet_ingest(sheet_df, "people", output)
    assert result_df.columns == ["id", "full.name"]
    assert_rows_equal(result_df, [(" 1", ""), ("2", "")])
    with pytest.raises(ValueError, match="differ"):
        sheet_ingest(frame(schema, (1, ["id", "ID"])), "people", output)
    with pytest.raises(Exception, match="row 2 has more cells"):
        sheet_ingest(frame(schema, (1, ["id"]), (2, ["1", "stray"])), "people", output)


def test_read_json_parses_arrays_and_captures_corrupt_records(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"id": 1},\n {"id": 2}]')
    # Intentionally truncated.
    (tmp_path / "bad.json").write_text('[{"id": ')
    schema = StructType.fromDDL("id int")
    df = read_json(spark, str(tmp_path), schema, multiline=True, undecodable="raw")
    assert_rows_equal(df, [(1, None), (2, None), (None, '[{"id": ')])


def test_avro_records_conform_to_schema(spark, frame, output):
    date_type = {"type": "int", "logicalType": "date"}
    fields = [
        {"name": "id", "type": "int"},
        {"name": "day", "type": ["null", date_type]},
    ]
    schema = RecordSchema(
        json.dumps({"type": "record", "name": "Visit", "fields": fields})
    )
    df = frame(
        "day string, id bigint",
        ("2024-01-02", 1),
        (None, 2),
        ("x", 3),
        (None, None),
        (None, 2**40),
    )
    schema.write(df.filter(schema.fits()), output)
    assert_rows_equal(schema.read(spark, output), [(1, date(2024, 1, 2)), (2, None)])


def test_accepted_and_rejected_payments_sum_to_input_count(spark, rough_tables, output):
    accepted = payments.payments_avro_records(spark, rough_tables, output).count()
    rejected = len(read_records(f"{output}/rejected_payments"))
    assert (
        rejected
        and accepted + rejected == read_table(spark, rough_tables, "payments").count()
    )


def test_blob_load_preserves_bytes_and_is_idempotent(spark, tmp_path, output):
    content = bytes(range(256)) + b"\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b.png").write_bytes(content)
    ingest.blob_table_load(spark, f"{tmp_path}/in", output)
    manifest_df = ingest.blob_table_load(spark, f"{tmp_path}/in", output)
    assert_rows_equal(
        manifest_df, [("a b.png", 258, hashlib.sha256(content).hexdigest())]
    )


def test_file_index_derives_split_and_label_from_path(spark, tmp_path, output):
    root = tmp_path / "image set"
    for path in (
        "train/cat/1.png",
        "train/cat/2.png",
        "test/sea lion/1.png",
        "readme.txt",
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("x")
    assert_rows_equal(
        ingest.labelled_file_index(spark, f"{root}/", output),
        [
            ("train/cat/1.png", "train", "cat", 2),
            ("train/cat/2.png", "train", "cat", 2),
            ("test/sea lion/1.png", "test", "sea lion", 1),
        ],
    )


def test_binarized_images_are_stored(frame, output):
    image_binarize(
        frame("id int, pixels array<array<int>>", (1, [[9, 11]])), output, threshold=10
    )
    assert read_records(f"{output}/binary_images") == [
        {"id": 1, "pixels": [[0.0, 1.0]]}
    ]


def test_only_specified_partitions_are_replaced(spark, frame, output):
    schema = "id int, month int"
    replace_partitions(frame(schema, (1, 1), (2, 2), (3, 3)), output, "month", [])
    original_files = list_data_files(f"{output}/month=1")
    with pytest.raises(Exception, match="USER_RAISED"):
        replace_partitions(failing(frame(schema, (9, 3))), output, "month", [2, 3])
    assert spark.read.parquet(output).count() == 3
    replace_partitions(frame(schema, (4, 3)), output, "month", [2, 3])
    assert_rows_equal(spark.read.parquet(output), [(1, 1), (4, 3)])
    assert list_data_files(f"{output}/month=1") == original_files


def test_batch_landing_rerun_does_not_duplicate_rows(spark, tmp_path, output):
    header = ",".join(payments.intake.LANDING_SCHEMA.names)

    def land_batch(week: str, txn_type: str):
        (tmp_path / "lake" / week).mkdir(parents=True)
        (tmp_path / "lake" / week / "a.csv").write_text(
            f"{header}\n{txn_type},1.50{',' * 9}\n"
        )
        return payments.payments_batch_landing(spark, f"{tmp_path}/lake", output)

    land_batch("week-2", " debit")
    landed_df = land_batch("week-1", '""')
    assert_rows_equal(
        landed_df.select("txn_type", "amount"), [(" debit", "1.50"), (None, "1.50")]
    )


def test_warehouse_layouts_match_and_are_overwritten_on_rerun(
    spark, rough_tables, tmp_path
):
    input_dir = f"{tmp_path}/delivery"
    output = f"{tmp_path}/output"
    payments_df = read_table(spark, rough_tables, "payments")
    for predicate in ("step > 330", "step < 16"):
        write_csv(payments_df.filter(predicate), input_dir)
        report_df = payments.fraud_warehouse_run(spark, input_dir, output)
    assert all(row[2:5] == row[5:] for row in report_df.collect())
    query = "SELECT booked_at::DATE, txn_type, count(*) FROM payments WHERE step < 16 GROUP BY ALL"
    assert_rows_equal(
        report_df.select(report_df.columns[:3]), run_sql(rough_tables, query)
    )
    for file in list_data_files(f"{output}/payments_partitioned"):
        runs = [
            txn_type
            for txn_type, _ in groupby(row["txn_type"] for row in read_records(file))
        ]
        assert len(runs) == len(set(runs))


def test_store_honours_write_mode_and_hides_options_in_repr(spark, frame, output):
    # Dummy password for this test.
    store = Store("json", {"path": output, "password": "made-up"}, mode="append")
    for _ in range(2):
        store.publish(frame("id bigint", (1,)))
    assert column(store.read(spark), "id") == [1, 1]
    assert "made-up" not in repr(store)


def test_seed_preserves_numeric_precision(spark, tmp_path, output):
    lines = ["id,power,huge", f"{10**39 + 1},1e100,1e400", f"{10**39 + 2},2.5E-3,2e400"]
    (tmp_path / "seed.csv").write_text("\n".join(lines))
    report_df = ingest.seed_load(spark, f"{tmp_path}/seed.csv", "numbers", output)
    assert_rows_equal(report_df.select("kind", "distinct_values"), [("number", 2)] * 3)
    assert read_seed(spark, f"{tmp_path}/seed.csv").first() == (
        str(10**39 + 1),
        1e100,
        "1e400",
    )


def test_large_export_or_seed_is_split_across_partitions(spark, tmp_path, settings):
    (tmp_path / "large.csv").write_text(
        "id\n" + "".join(f"{n}\n" for n in range(20_000))
    )
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    export_df = read_exports(spark, str(tmp_path), splittable=["large"])["large"]
    for df in (export_df, read_seed(spark, str(tmp_path), splittable=True)):
        assert df.count() == 20_000 and len(set(column(df, F.spark_partition_id()))) > 4

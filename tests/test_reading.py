"""Tests for listing delivered files and reading them, whole or split into parts."""

import pytest
from pyspark.sql import functions as F

from loadbay import Lake
from loadbay.datasets import PRODUCTS
from loadbay.operators.admission import inspect_files
from loadbay.scratch import materialize
from loadbay.sources.deliveries import (
    data_rows,
    failed_files,
    read_csv,
    read_files,
    read_xlsx,
)
from loadbay.sources.landing import find_uploads, list_files, list_landing
from loadbay.sources.parts import (
    MAX_CONTENT_PARTS,
    MAX_TASK_BYTES,
    OPEN_COST_BYTES,
    PART_BYTES,
    with_part_count,
    split_into_parts,
    repartition_by_size,
)
from tests.support.compare import assert_same_rows
from tests.support.files import (
    CORRUPT_SHEET_XML,
    make_csv_bytes,
    put,
    build_sheet_xml,
    build_workbook,
)
from tests.support.rows import create_jvm_df

HEADER = PRODUCTS.columns
SMALL_SPLIT_SIZES = {"csv": 37, "xlsx": 300}


def build_manifest(spark, directory):
    files_df = list_files(spark, str(directory)).withColumn(
        "dataset", F.lit(PRODUCTS.name)
    )
    return materialize(inspect_files(files_df))


def by_name(manifest_df, rows_df):
    file_names_df = manifest_df.select(
        "file_id", F.substring_index("path", "/", -1).alias("name")
    )
    return file_names_df.join(rows_df, "file_id").drop("file_id")


def test_read_csv_preserves_raw_field_values(spark, tmp_path):
    lines = [
        '007,,"","12"" pan, big"',
        "",
        "NA, 1 ",
        "#8,null,a\\b,x,surplus",
        '"9",1,T"ea,\\',
    ]
    lines += ["a\uffffb,c\rd,e\0f,g"]
    put(
        tmp_path,
        "a.csv",
        b"\xef\xbb\xbf" + make_csv_bytes(HEADER) + "\r\n".join(lines).encode(),
    )
    assert_same_rows(
        data_rows(read_csv(build_manifest(spark, tmp_path), PRODUCTS.schema)).drop(
            "file_id"
        ),
        [
            (1, "007", None, None, '12" pan, big'),
            (2, "NA", " 1 ", None, None),
            (3, "#8", "null", "a\\b", "x"),
            (4, "9", "1", 'T"ea', "\\"),
            (5, "a\uffffb", "c\rd", "e\0f", "g"),
        ],
    )


def test_read_csv_ignores_any_number_of_extra_fields(spark, tmp_path):
    record = '7,1,"Tea, ""fine""",cup' + "," * 21_000 + '"x,y"'
    put(
        tmp_path,
        "a.csv",
        make_csv_bytes(HEADER) + f"{record}\n8,1,Tea,{'n' * 9000}".encode(),
    )
    rows_df = data_rows(
        read_csv(build_manifest(spark, tmp_path), PRODUCTS.schema)
    ).select(HEADER)
    assert_same_rows(
        rows_df, [("7", "1", 'Tea, "fine"', "cup"), ("8", "1", "Tea", "n" * 9000)]
    )


def test_rejects_files_exceeding_max_line_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loadbay.sources.objects.MAX_LINE_BYTES", 100)
    put(tmp_path, "header.csv", b"x" * 500)
    put(tmp_path, "body.csv", make_csv_bytes(HEADER) + b"x" * 500)
    manifest_df = build_manifest(spark, tmp_path)
    delivery_df = read_files(
        manifest_df.dropna(subset="header"),
        PRODUCTS.schema,
        part_bytes=SMALL_SPLIT_SIZES,
    )
    causes_df = manifest_df.select("cause").dropna().union(delivery_df.select("cause"))
    assert_same_rows(causes_df, [("LineTooLong: a line has more than 100 bytes",)] * 2)


def test_partition_count_scales_with_input_size(spark):
    for file_count, size_bytes, expected_partitions in (
        (3, 10, 1),
        (300, MAX_TASK_BYTES // 2 - OPEN_COST_BYTES, 150),
    ):
        files_df = spark.range(file_count).withColumn("size_bytes", F.lit(size_bytes))
        assert (
            repartition_by_size(files_df).rdd.getNumPartitions() == expected_partitions
        )


def test_large_csv_has_consecutive_row_numbers(spark, tmp_path):
    put(
        tmp_path,
        "a.csv",
        make_csv_bytes(HEADER, *[[row_no] for row_no in range(1, 2501)]),
    )
    rows_df = read_csv(build_manifest(spark, tmp_path), PRODUCTS.schema).select(
        "row_no", "product_id"
    )
    assert_same_rows(rows_df, [(row_no, str(row_no)) for row_no in range(1, 2501)])


def test_read_xlsx_maps_columns_by_header_per_sheet(spark, tmp_path):
    reordered_sheet = build_sheet_xml(
        ["Department", "till", "PRODUCT_ID", "department"], ["Tea", 4, 2.0, "Pans"]
    )
    put(
        tmp_path,
        "a.xlsx",
        build_workbook(
            build_sheet_xml(HEADER, [1, 5, "N/A", "cup"]), "", reordered_sheet
        ),
    )
    assert_same_rows(
        data_rows(read_xlsx(build_manifest(spark, tmp_path), PRODUCTS.schema)).drop(
            "file_id"
        ),
        [(1, "1", "5", None, "cup"), (2, "2", None, "Tea", None)],
    )


@pytest.mark.parametrize(
    "part_bytes", [PART_BYTES, SMALL_SPLIT_SIZES], ids=["whole", "cut"]
)
def test_file_reads_are_atomic_and_preserve_row_order(spark, tmp_path, part_bytes):
    records = [(str(n), "1", "Thé", "long " * (n % 20) + "name") for n in range(1, 61)]
    sheets = [
        build_sheet_xml(HEADER, *records[start : start + 12])
        for start in range(0, 60, 12)
    ]
    put(
        tmp_path,
        "a.csv",
        make_csv_bytes(HEADER, *records).replace(b"name\n", b"name\r\n\n"),
    )
    put(tmp_path, "b.xlsx", build_workbook(*sheets))
    put(
        tmp_path,
        "damaged.xlsx",
        build_workbook(*sheets, CORRUPT_SHEET_XML, CORRUPT_SHEET_XML),
    )
    path_to_delete = put(tmp_path, "gone.csv", make_csv_bytes(HEADER, *records))
    manifest_df = build_manifest(spark, tmp_path)
    path_to_delete.unlink()

    delivery_df = read_files(manifest_df, PRODUCTS.schema, part_bytes=part_bytes)

    assert_same_rows(
        by_name(manifest_df, data_rows(delivery_df)),
        [
            (name, int(record[0]), *record)
            for name in ("a.csv", "b.xlsx")
            for record in records
        ],
    )
    failed_df = by_name(manifest_df, failed_files(delivery_df)).select("name")
    assert_same_rows(failed_df, [("damaged.xlsx",), ("gone.csv",)])


def test_large_files_with_inline_content_are_split_across_tasks(spark):
    records = [(str(n), "1", "Tea", "cup") for n in range(1, 61)]
    sheets = [
        build_sheet_xml(HEADER, *records[start : start + 12])
        for start in range(0, 60, 12)
    ]
    uploads = [
        (1, "a.csv", make_csv_bytes(HEADER, *records)),
        (2, "b.xlsx", build_workbook(*sheets)),
        (3, "damaged.xlsx", build_workbook(*sheets, CORRUPT_SHEET_XML)),
    ]
    uploads_df = create_jvm_df(
        spark, uploads, "file_id long, object_key string, content binary"
    ).withColumns(
        {
            "size_bytes": F.length("content").cast("long"),
            "dataset": F.lit(PRODUCTS.name),
        }
    )
    manifest_df = materialize(
        inspect_files(uploads_df).join(
            uploads_df.select("file_id", "content"), "file_id"
        )
    )

    delivery_df = read_files(manifest_df, PRODUCTS.schema, part_bytes=SMALL_SPLIT_SIZES)

    expected = [
        (file_id, int(record[0]), *record) for file_id in (1, 2) for record in records
    ]
    assert_same_rows(data_rows(delivery_df), expected)
    assert_same_rows(failed_files(delivery_df).select("file_id"), [(3,)])
    parts_df = split_into_parts(
        with_part_count(manifest_df.filter("file_id = 1"), SMALL_SPLIT_SIZES)
    )
    assert parts_df.count() == MAX_CONTENT_PARTS
    assert parts_df.select(F.spark_partition_id()).distinct().count() > 1


def test_list_landing_returns_all_raw_zone_files(spark, tmp_path):
    keys = ["raw/orders/_first.csv", "raw/orders/day/[1] 100%+é*.csv", "raw/.empty"]
    keys += [f"raw/{'deeper/' * depth}{n}.csv" for depth in range(5) for n in range(20)]
    for key in [*keys, "archived/raw/orders/old.csv"]:
        put(tmp_path / "drop", key, b"")
    put(tmp_path / "other", "raw/a.csv", b"abc")
    put(tmp_path, "no bucket.txt", b"")

    def list_objects(*buckets):
        files_df = list_landing(spark, Lake("unused", str(tmp_path), buckets=buckets))
        return files_df.select("bucket", "object_key", "size_bytes")

    assert_same_rows(
        list_objects(), [*[("drop", key, 0) for key in keys], ("other", "raw/a.csv", 3)]
    )
    assert_same_rows(list_objects("other", "absent"), [("other", "raw/a.csv", 3)])


def test_event_based_file_discovery_matches_listing(spark, tmp_path):
    for name in ("drop/raw/orders/a b.csv", "other/raw/orders/a.csv"):
        put(tmp_path, name, b"abc")
    lake = Lake("unused", str(tmp_path), buckets=("drop",))
    keys = [
        "raw/orders/a b.csv",
        "raw/orders",
        "raw/gone.csv",
        "../other/raw/orders/a.csv",
        None,
    ]
    events = [("other", "raw/orders/a.csv"), *[("drop", key) for key in keys * 2]]

    uploads_df = find_uploads(
        create_jvm_df(spark, events, "bucket string, object_key string"), lake
    )

    assert uploads_df.count() == 1
    assert_same_rows(uploads_df, list_landing(spark, lake).select(*uploads_df.columns))

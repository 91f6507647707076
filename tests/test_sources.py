"""Tests of input readers, CSV and database snapshots, and crash-safe table storage."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from duewatch.operators import exports
from duewatch.plans import extraction, scoring
from duewatch.plans.workspace import Workspace
from duewatch.schemas import INVOICES, LEDGER, MissingColumnError, conform_to_schema
from duewatch.sources import csv_records, database
from duewatch.sources.csv_files import (
    export_csv,
    read_csv,
    read_export_lines,
    snapshot_to_csv,
)
from duewatch.sources.database import DatabaseView
from duewatch.sources.inputs import normalize_headers, read_input
from duewatch.sources.scratch import scratch_space, shared_folder
from duewatch.sources.stages import DISCARDED, StageStore
from duewatch.sources.tables import (
    load_table,
    replace_partitions,
    save_table,
    small_table,
)
from tests.builders import copy_inputs, day, make_df, make_invoice, write_inputs
from tests.compare import assert_same_rows

ONE_INVOICE = make_invoice(
    "0012", "2023-01-02 23:59:59.000001", "2023-01-10", None, "-0.01"
)


def test_read_input_ignores_extra_columns_and_reports_missing_ones(spark, tmp_path):
    data_dir = write_inputs(tmp_path, invoices=[ONE_INVOICE])
    table = pq.read_table(tmp_path / "invoices.parquet")
    pq.write_table(table.append_column("extra", [[1]]), tmp_path / "invoices.parquet")
    assert read_input(spark, data_dir, "invoices").columns == INVOICES.names
    pq.write_table(table.drop_columns("vencimento"), tmp_path / "invoices.parquet")
    with pytest.raises(MissingColumnError, match="vencimento"):
        read_input(spark, data_dir, "invoices")


def test_invalid_dates_become_null_but_invalid_numbers_raise(spark):
    strings_df = make_df(
        spark, [("soon",) * 9], ", ".join(f"{name} string" for name in LEDGER.names)
    )
    typed_df = conform_to_schema(strings_df, LEDGER, "the ledger")
    assert conform_to_schema(strings_df, LEDGER[:3], "the ledger").first() == (
        "soon",
        None,
        None,
    )
    with pytest.raises(PySparkException, match="amount holds a value"):
        typed_df.collect()


def test_read_input_accepts_snapshot_with_source_headers(spark, tmp_path):
    df = small_table(spark, [ONE_INVOICE], INVOICES)
    source_headers = {
        "cnpj_frota": "CNPJ",
        "fim_periodo": "Fim período",
        "valor_total": "Valor Total R$",
    }
    snapshot_to_csv(
        df.withColumnsRenamed(source_headers),
        f"{tmp_path}/invoices.csv",
        datetime(2023, 7, 31),
    )
    assert_same_rows(read_input(spark, str(tmp_path), "invoices"), df)


def test_normalize_headers_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="fim_periodo"):
        normalize_headers(
            make_df(spark, [], "`Fim período` int, FimPeriodo int"), INVOICES
        )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings covering CSV writer edge cases.
    notes = [
        " padded ",
        'a "b", c',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
    ]
    notes += [
        "nan",
        "NULL",
        "#1",
        "\t",
        " ",
        "sócio ✓",
        "﻿x",
        "a\0b",
        "x" * 50_000,
        "",
        None,
    ]
    df = small_table(
        spark, [{**ONE_INVOICE, "observacao": note} for note in notes], INVOICES
    )
    for _ in range(2):
        exported_df = export_csv(df, str(tmp_path / "csv"))
    assert_same_rows(exported_df, df)
    assert_same_rows(exported_df.select("observacao"), df.select("observacao"))
    assert exported_df.count() == len(notes)


def test_export_lines_are_numbered_across_splits(spark, tmp_path):
    contents = {
        "big.csv": [f"line {n}" for n in range(3_000)],
        "small.csv": ["header", "", "last"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_export_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = sorted((Path(row.file_path).name, row.line_no, row.line) for row in rows)
    assert actual == [
        (name, *pair) for name, lines in contents.items() for pair in enumerate(lines)
    ]


def test_every_export_line_gets_validation_status(spark, as_if_large):
    # Synthetic exports: one file with a valid header and some invalid lines, and three files
    # with invalid headers.
    header = "CNPJ,Modalidade,CargoDono,Estado,Email Dono,Município,DataInicioContrato,dataConsulta"
    valid_line = '007,1.0,"Sócio, ""fundador""", SP,,,2023-02-30,2023-07-31'
    files = {
        1: [header, valid_line, "", "007,1", header, valid_line + ","],
        2: [header.replace("Estado", "UF"), valid_line],
        3: [header + ",ESTADO", valid_line + ",SP"],
        4: ['"' + header, valid_line],
    }
    rows = [
        (file_id, *numbered)
        for file_id, lines in files.items()
        for numbered in enumerate(lines)
    ]
    lines = make_df(
        spark, [*rows, (5, 1, valid_line)], "file_id long, line_no long, line string"
    )
    headers = (
        exports.check_headers(lines, exports.ACCOUNT_EXPORT)
        .orderBy("file_id")
        .collect()
    )
    header_statuses = [
        "ok",
        "missing_column",
        "duplicate_column",
        "no_header",
        "no_header",
    ]
    assert [row.status for row in headers] == header_statuses
    assert headers[1].missing == ["estado"]

    validated_df = exports.validate_lines(lines, exports.ACCOUNT_EXPORT).orderBy(
        "file_id", "line_no"
    )
    first, *rest = validated_df.collect()
    assert first[2:9] == ("007", 1, 'Sócio, "fundador"', " SP", None, None, None)
    assert (first.verdict, first.bad_date) == ("accepted", True)
    line_statuses = ["empty", "malformed", "bad_number", "malformed", *["refused"] * 4]
    assert [row.verdict for row in rest] == line_statuses


@pytest.fixture
def connection(spark, tmp_path):
    # Derby runs embedded and in memory, so it does not listen on a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return {"url": "jdbc:derby:memory:billing;create=true"}


def test_database_view_is_read_over_multiple_connections(spark, connection):
    rows = [
        (n or None, Decimal(n) / 4, datetime(2023, 1, 1, 0, 0, 0, n)) for n in range(40)
    ]
    df = make_df(spark, rows, "ID long, TOTAL decimal(18,2), DUE timestamp_ntz")
    df.coalesce(1).write.jdbc(connection["url"], "BILLING")
    actual_df = DatabaseView("BILLING", "ID", connection, connections=4).read(spark)
    assert actual_df.select(spark_partition_id()).distinct().count() == 4
    assert_same_rows(actual_df, df)


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("column", ["ID", "DUE", "SEEN"])
def test_skewed_partition_column_yields_balanced_partitions(spark, connection, column):
    start = datetime(2023, 1, 1)
    offsets = [*range(900), *range(30_000, 30_099), 2_000_000]
    rows = [
        (n**3, start.date() + timedelta(n), start + timedelta(0, n, n)) for n in offsets
    ]
    df = make_df(spark, [*rows, (None,) * 3], "ID long, DUE date, SEEN timestamp_ntz")
    df.coalesce(1).write.jdbc(connection["url"], f"BY_{column}")
    actual_df = DatabaseView(f"BY_{column}", column, connection, connections=5).read(
        spark
    )
    assert partition_sizes(actual_df) == pytest.approx([200] * 5, abs=50)
    assert_same_rows(actual_df, df)


def test_recent_ids_are_queried_once_and_hot_id_spans_partitions(
    spark, connection, monkeypatch
):
    # ID 7 has a third of the rows. The IDs up to 99 were billed in July.
    ids = [7 if n % 3 == 0 else n % 400 for n in range(1200)]
    rows = [
        (n, str(key), datetime(2023, 7 if key < 100 else 1, 1))
        for n, key in enumerate(ids)
    ]
    df = make_df(spark, rows, "N long, ID string, SEEN timestamp_ntz")
    writer = df.coalesce(1).write.option("createTableColumnTypes", "ID VARCHAR(20)")
    writer.jdbc(connection["url"], "SKEWED")
    statements, original_load = [], DatabaseView._load

    def load_spy(view, session, table, predicates=None):
        statements.extend(f"{table} {predicate}" for predicate in predicates or [""])
        return original_load(view, session, table, predicates)

    def read_seen_since(start_date):
        view = DatabaseView("SKEWED", "N", connection, connections=6)
        return view.read_ids_seen_since(spark, "ID", "SEEN", day(start_date))

    monkeypatch.setattr(DatabaseView, "_load", load_spy)
    actual_df = read_seen_since("2023-07-01")
    assert sum("2023-07-01" in statement for statement in statements) == 1
    assert partition_sizes(actual_df) == pytest.approx([100] * 6, abs=30)
    assert_same_rows(actual_df, df.where("int(ID) < 100"))
    assert read_seen_since("2024-01-01").isEmpty()
    monkeypatch.setattr(database, "MAX_LISTED_IDS", 50)
    assert_same_rows(read_seen_since("2023-07-01"), df)


def test_database_view_fetches_history_for_recent_ids_only(spark, tmp_path, connection):
    recent = [(tax_id, "2023-07-25") for tax_id in ("0012", "0", "12x", "", None)]
    old = [
        (tax_id, "2023-07-24 23:59:59") for tax_id in ("12", "12", "000", "120", "7")
    ]
    invoices = [
        make_invoice(*pair, None, None, invoice_id=n)
        for n, pair in enumerate(recent + old)
    ]
    data_dir = write_inputs(tmp_path / "data", invoices=invoices)
    raw_df = small_table(spark, invoices, INVOICES).drop("data_consulta")
    raw_df = raw_df.withColumnsRenamed(
        {"cnpj_frota": "CNPJ", "fim_periodo": "Fim período"}
    )
    # Spark cannot write a null to a Derby VARCHAR column.
    writer = raw_df.fillna({"CNPJ": "?"}).write.option(
        "createTableColumnTypes", "CNPJ VARCHAR(20)"
    )
    writer.jdbc(connection["url"], "BILLS")
    view = DatabaseView("BILLS", '"invoice_id"', connection, connections=2)

    fetched_df = view.read_ids_seen_since(
        spark, "CNPJ", "Fim período", day("2023-07-25")
    )
    assert {row.CNPJ for row in fetched_df.collect()}.isdisjoint({"120", "7"})
    view_snapshot_df = extraction.extract_recent_snapshot(spark, "nowhere", view=view)
    assert sorted(row.invoice_id for row in view_snapshot_df.collect()) == [
        0,
        1,
        5,
        6,
        7,
    ]
    assert_same_rows(
        view_snapshot_df, extraction.extract_recent_snapshot(spark, data_dir)
    )
    assert extraction.recent_billing_extract(spark, "nowhere", view=view).count() == 7


def test_recent_snapshot_is_reused_on_same_day_and_usable_for_scoring(
    spark, small_data, tmp_path
):
    for hour in (7, 18):
        extracted_at = datetime(2023, 7, 31, hour)
        snapshot_df = extraction.extract_recent_snapshot(
            spark, small_data, str(tmp_path), extracted_at
        )
        assert {row.data_consulta.hour for row in snapshot_df.collect()} == {7}
    data_dir = copy_inputs(small_data, tmp_path / "data", "holidays", "fleet_accounts")
    snapshot_dir = str(tmp_path / "recent_snapshots" / "2023-07-31")
    actual_df = scoring.scoring_features(spark, data_dir, invoices_dir=snapshot_dir)
    assert_same_rows(actual_df, scoring.scoring_features(spark, small_data))


def test_csv_with_single_line_records_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "big.csv").write_text("n,note\n" + '1,"a, ""b"""\n' * 400_000)
    default_df, split_df = (
        read_csv(spark, str(tmp_path), single_line) for single_line in (None, True)
    )
    assert split_df.select(spark_partition_id()).distinct().count() > 1
    for df in (default_df, split_df):
        assert df.groupBy("n", "note").count().collect() == [("1", 'a, "b"', 400_000)]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def read_csv_unsplit(spark, directory):
    options = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}
    return spark.read.options(**options).csv(str(directory))


def test_csv_with_multiline_fields_is_read_in_parallel(spark, tmp_path, small_splits):
    # Synthetic notes. The last one resembles multiple records and is longer than two splits.
    notes = [
        "plain",
        "",
        '""',
        '"a\nb"',
        '"\n\n"',
        '"a\r\nb\r"',
        '"""\n""x"",\n"""',
        " é ",
        "\\",
    ]
    notes = notes * 200 + ['"' + "7,n,note\n" * 2_500 + '"']
    records = [
        f"{n},{note},{notes[n * 7 % 1800]}" for n, note in enumerate(notes + notes[:50])
    ]
    header = 'n,"Observação\nlonga",Valor R$'
    (tmp_path / "big.csv").write_text(
        "\n".join([header, *records, "", "9,last,line"]), newline=""
    )
    (tmp_path / "small.csv").write_text(f'{header}\n1,"x\ny",z\n', newline="")
    lines_df = csv_records._read_lines_with_toggle_counts(spark, str(tmp_path))
    assert lines_df.select("split").distinct().count() > 5
    actual_df = read_csv(spark, str(tmp_path))
    assert len(partition_sizes(actual_df)) > 4 and actual_df.count() == len(records) + 2
    assert_same_rows(actual_df, read_csv_unsplit(spark, tmp_path))


def test_stray_quotes_in_large_csv_do_not_drop_rows(spark, tmp_path, small_splits):
    records = [
        f'{n},{n}" wide' if n in (5, 900) else f"{n},plain" for n in range(2_000)
    ]
    (tmp_path / "big.csv").write_text("\n".join(["n,note", *records]))
    assert_same_rows(read_csv(spark, str(tmp_path)), read_csv_unsplit(spark, tmp_path))
    assert read_csv_unsplit(spark, tmp_path).count() == len(records)


def test_csv_with_stray_quotes_and_multiline_fields_is_splittable(
    spark, tmp_path, small_splits
):
    # Synthetic notes. The last few have lines that parse differently inside and outside quotes.
    notes = [
        '17" wheels',
        'a""b"',
        "plain",
        "",
        '""',
        '"a\nb"',
        '",\n,"',
        '"\n"',
        '"""\n"",x\n"',
    ]
    rng = random.Random(0)
    for name, n_records in {
        "big.csv": 6_000,
        "other.csv": 1_500,
        "tiny.csv": 3,
    }.items():
        records = [
            ",".join([*rng.choices(notes, k=2), str(n)]) for n in range(n_records)
        ]
        records.insert(
            2, '5" pipe,"' + '7,""n"",note\n' * min(n_records, 2_000) + '",0'
        )
        (tmp_path / name).write_text("\n".join(["a,b,n", *records]))
    assert csv_records.split_records(spark, str(tmp_path)).count() == 7_506
    assert_same_rows(read_csv(spark, str(tmp_path)), read_csv_unsplit(spark, tmp_path))


def test_splits_with_ambiguous_quote_state_are_resolved(spark, tmp_path, small_splits):
    # Each line with a quote opens a field if it starts outside one, and closes it otherwise.
    records = ['"' + "\nx" * (n % 7) + '\n"' for n in range(9_000)]
    (tmp_path / "big.csv").write_text("\n".join(["note", *records]))
    actual = csv_records.split_records(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in actual) == sorted(records)


def test_split_records_returns_none_for_unterminated_quote(
    spark, tmp_path, small_splits
):
    (tmp_path / "big.csv").write_text(
        "n,note\n" + "1,plain\n" * 2_000 + '2,"open\n3,plain\n'
    )
    assert csv_records.split_records(spark, str(tmp_path)) is None


def test_record_with_missing_field_in_large_csv_raises(spark, tmp_path, small_splits):
    (tmp_path / "big.csv").write_text("n,note\n" + '1,"a\nb"\n' * 2_000 + "2\n")
    df = read_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED"):
        df.collect()


def test_overlapping_scratch_spaces_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    contexts = [scratch_space(spark), scratch_space(spark)]
    for context in contexts:
        context.__enter__()
    for context, expected in zip(contexts, ["true", original_value]):
        context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == expected


def test_scratch_space_deletes_files_on_exit(spark):
    with scratch_space(spark) as materialize:
        materialized_df = materialize(spark.range(3))
        (first_file, *_), row_count = (
            materialized_df.inputFiles(),
            materialized_df.count(),
        )
    assert (
        row_count == 3
        and not Path(first_file.removeprefix("file:")).parents[1].exists()
    )


def test_only_committed_tables_with_matching_key_are_loaded(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path / "done"), key="monday")
    spark.range(3).write.parquet(str(tmp_path / "stopped"))
    assert load_table(spark, str(tmp_path / "done"), "monday").count() == 3
    assert load_table(spark, str(tmp_path / "done"), "tuesday") is None
    assert load_table(spark, str(tmp_path / "stopped")) is None


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    dates = [day(f"2023-0{month}-01") for month in (1, 2, 3)]
    path = str(tmp_path / "runs")
    replace_partitions(
        make_df(spark, [(d, 1) for d in dates], "run date, n int"), path, "run", dates
    )
    replace_partitions(
        make_df(spark, [(dates[1], 2)], "run date, n int"), path, "run", dates[1:]
    )
    assert sorted(spark.read.parquet(path).collect()) == [(1, dates[0]), (2, dates[1])]


def test_stages_are_reused_only_for_same_build_key(spark, tmp_path):
    def make_store(build_key):
        return StageStore(spark, str(tmp_path), build_key)

    assert not make_store("a").run("counts", lambda: spark.range(1)).reused
    resumed = make_store("a")
    assert resumed.run("counts", lambda: pytest.fail("recomputed")).reused
    assert not resumed.run("delays", lambda: spark.range(2)).reused
    assert not make_store("b").run("counts", lambda: spark.range(3)).reused
    resumed.discard()
    (reused_stage_dir,) = (tmp_path / "a").iterdir()
    assert (
        reused_stage_dir.name.startswith("counts-")
        and (reused_stage_dir / DISCARDED).exists()
    )
    assert not make_store("a").run("counts", lambda: spark.range(1)).reused
    assert make_store("b").run("counts", lambda: pytest.fail("recomputed")).reused


def test_same_size_rewrite_of_nested_file_changes_cache_key(spark, tmp_path):
    def get_cache_key():
        return Workspace(spark, str(tmp_path)).key(["invoices"])

    part_file = tmp_path / "invoices.parquet" / "day=1" / "part-0.parquet"
    part_file.parent.mkdir(parents=True)
    part_file.write_text("old")
    os.utime(part_file, (0, 0))
    original_key = get_cache_key()
    (part_file.parent / "_SUCCESS").touch()
    assert get_cache_key() == original_key
    part_file.write_text("new")
    assert get_cache_key() != original_key


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))

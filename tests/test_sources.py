from __future__ import annotations

import csv
import itertools
import json
from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, xxhash64

from formline.functions.codes import Codebook
from formline.schemas import INT, LONG, RAW_TABLES, TEXT, schema
from formline.sources import storage, tables
from formline.sources.loads import BUCKETS_SETTING, AppendTable, KeyedTable
from formline.sources.outputs import Outputs
from formline.sources.page_files import import_page_files, read_page_files
from formline.sources.tsv import (
    LINE_BREAKS_SETTING,
    export_tsv,
    read_numeric_tsv,
    read_tsv,
    write_tsv,
)
from tests.builders import build_label_rows, write_tables
from tests.helpers import assert_same_rows, collect_rows, settings

KEY_VALUE_SCHEMA = schema(key=TEXT, value=LONG)
SPLIT_FILE_SETTINGS = {
    LINE_BREAKS_SETTING: "false",
    "spark.sql.files.maxPartitionBytes": 2000,
}


class TestTsv:
    AWKWARD = ["".join(chars) for chars in itertools.product('\t\n\r"\\ #馬', repeat=3)]

    def test_special_characters_round_trip_in_spark_and_csv_reader(
        self, spark, tmp_path
    ):
        rows = [(text, "007", text) for text in self.AWKWARD]
        df = spark.createDataFrame(rows, "a string, id string, b string").repartition(3)
        assert_same_rows(export_tsv(df, str(tmp_path)), rows)

        csv_rows = []
        for path in tmp_path.glob("part-*"):
            with path.open(encoding="utf-8", newline="") as file:
                header, *lines = csv.reader(file, delimiter="\t")
            assert header == ["a", "id", "b"]
            csv_rows += map(tuple, lines)
        assert sorted(csv_rows) == sorted(rows)

    def test_export_overwrites_and_only_converts_empty_strings_to_null(
        self, spark, tmp_path
    ):
        timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
        df = spark.createDataFrame(
            [("", None, timestamp)], "a string, b string, at timestamp_ntz"
        )
        write_tsv(df, str(tmp_path))
        assert collect_rows(export_tsv(df, str(tmp_path))) == [(None, None, timestamp)]

    def test_reads_integers_written_by_pandas(self, spark, tmp_path):
        nullable_pdf = pd.DataFrame({"a": [1, None], "b": [2, 3]})
        nullable_pdf.to_csv(tmp_path / "t.tsv", sep="\t", index=False)
        df = read_numeric_tsv(spark, str(tmp_path), schema(a=INT, b=LONG))
        assert_same_rows(df, [(1, 2), (None, 3)])

    @pytest.mark.parametrize("text", ["b\ta\n1\t2\n", "a\tb\n1\tx\n"])
    def test_schema_mismatch_raises(self, spark, tmp_path, text):
        (tmp_path / "t.tsv").write_text(text)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_tsv(spark, str(tmp_path), schema(a=INT, b=INT)).collect()

    def test_single_line_mode_splits_files_and_rejects_embedded_newlines(
        self, spark, tmp_path
    ):
        path = tmp_path / "t.tsv"
        path.write_text("a\tb\n" + 'x\t"y\tz"\n' * 500)
        with settings(spark, SPLIT_FILE_SETTINGS):
            df = read_tsv(spark, str(path))
            assert collect_rows(df) == [("x", "y\tz")] * 500
            assert df.select(spark_partition_id()).distinct().count() > 1
            path.write_text('a\tb\nx\t"y\nz"\n')
            with pytest.raises(Exception, match="FAILED_READ_FILE"):
                read_tsv(spark, str(path)).select("a").collect()


class TestRawTables:
    @pytest.mark.parametrize(
        "tuning", [{}, SPLIT_FILE_SETTINGS], ids=["whole files", "split files"]
    )
    def test_line_ids_follow_file_and_row_order(self, spark, tmp_path, tuning):
        columns = RAW_TABLES["race_results"].names[1:-1]
        (tmp_path / "race_results.tsv").mkdir()
        for part, lines in enumerate([range(1, 4), range(4, 300)]):
            rows = [columns, *([str(line)] * len(columns) for line in lines)]
            text = "".join("\t".join(row) + "\n" for row in rows)
            (tmp_path / "race_results.tsv" / f"part-{part}.tsv").write_text(text)
        with settings(spark, tuning):
            df = tables.read_raw_table(spark, tmp_path, "race_results")
        assert_same_rows(
            df.select("line_id", "finish"), [(n, str(n)) for n in range(1, 300)]
        )

    def test_japanese_headers_in_any_order(self, spark, tmp_path):
        headers = (
            "頭 数,レース名,馬 場,距離,天 気,着差,賞金,着 順,日付,映像,horse_id".split(
                ","
            )
        )
        cells = "16,新馬,良,芝1600,晴,-0.2,,1,2022/12/04,,0000000012".split(",")
        (tmp_path / "horse_runs.tsv").write_text(
            "\t".join(headers) + "\r\n" + "\t".join(cells) + "\r\n",
            encoding="utf-8",
            newline="",
        )
        assert collect_rows(tables.read_raw_table(spark, tmp_path, "horse_runs")) == [
            (
                "0000000012",
                "2022/12/04",
                "1",
                None,
                "-0.2",
                "晴",
                "芝1600",
                "良",
                "新馬",
                "16",
                None,
            )
        ]

    def test_errors_name_missing_tables_and_columns(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="race_entries.parquet"):
            tables.read_raw_table(spark, tmp_path, "race_entries")
        spark.createDataFrame([("1",)], "race_id string").write.parquet(
            f"{tmp_path}/race_entries.parquet"
        )
        with pytest.raises(ValueError, match="race_date, horse_id"):
            tables.check_raw_table(spark, tmp_path, "race_entries")

    def test_codebook_preserves_dictionary_order(self, spark, tmp_path):
        default = Codebook.default().dictionaries
        assert tables.read_codebook(spark, tmp_path).dictionaries == default

        from_table = tables.read_codebook(
            spark, write_tables(tmp_path, code_labels=build_label_rows())
        )
        assert list(from_table.dictionaries["race_class"]) == list(
            default["race_class"]
        )

        (tmp_path / "code_labels").mkdir()
        (tmp_path / "code_labels" / "sex.json").write_text(
            json.dumps({"牝": 5, "セ": 0, "牡": 1})
        )
        from_json = tables.read_codebook(spark, tmp_path).dictionaries
        assert list(from_json["sex"].items()) == [("牝", 5), ("セ", 0), ("牡", 1)]


def test_page_files_are_imported_as_raw_bytes(spark, tmp_path):
    pages = [
        ("result", "202306010101", b"\xff\xfe"),
        ("horse", "0000000012", b"a"),
        ("horse", "two words.v2", b"b"),
        ("horse", "_underscored", b"c"),
        ("_kind", "_both", b"d"),
        ("horse", "empty", b""),
        ("horse", "_empty", b""),
        ("horse", ".dot", b"e"),
        ("horse", "_a=b", b"f"),
        (".kind", "plain", b"g"),
    ]
    for kind, key, content in pages:
        (tmp_path / "in" / kind).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / kind / f"{key}.bin").write_bytes(content)
    (tmp_path / "in" / "result" / "notes.txt").write_text("no page")
    assert_same_rows(
        import_page_files(spark, f"{tmp_path}/in", f"{tmp_path}/table"), pages
    )
    pages_df = read_page_files(spark, f"{tmp_path}/in").withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in pages_df.collect() if row.page_key[0] in "_."}) > 1


def test_digest_depends_on_row_content_not_order(spark):
    def compute_digest(*rows):
        return storage.content_digest(
            spark.createDataFrame(list(rows), "a string, b string")
        )

    row_a, row_b = ("x", None), (None, "x")
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    assert (
        len(
            {
                compute_digest(),
                compute_digest(row_a),
                compute_digest(row_b),
                compute_digest(row_a, row_a),
            }
        )
        == 4
    )


def test_save_overwrites_only_previous_outputs(spark, tmp_path):
    write_tables(tmp_path, race_payouts=[{}])
    for n_rows in (3, 2):
        assert (
            Outputs(spark, tmp_path).save(numbers=spark.range(n_rows))[0].count()
            == n_rows
        )
    with pytest.raises(FileExistsError, match="race_payouts.parquet"):
        Outputs(spark, tmp_path).save(race_payouts=spark.range(1))
    assert tables.read_raw_table(spark, tmp_path, "race_payouts").first().tickets == "5"


class TestSharedFolder:
    @staticmethod
    def session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    def test_uses_cluster_checkpoint_dir(self):
        path = storage.new_shared_path(
            self.session("yarn", "hdfs:///shared/"), "scratch"
        )
        assert path.startswith("hdfs:///shared/formline-scratch-")

    def test_scratch_scope_deletes_only_tables_created_inside_it(self, spark):
        outer_df = storage.materialize(spark.range(3))
        with storage.scratch_scope(spark):
            scratch_files = storage.materialize(outer_df).inputFiles()
        assert scratch_files and not any(
            storage.exists(spark, file) for file in scratch_files
        )
        assert outer_df.count() == 3

    def test_cluster_without_checkpoint_dir_raises(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.new_shared_path(self.session("yarn", None), "scratch")


class TestLoads:
    @pytest.fixture
    def pairs(self, spark):
        return lambda *rows: spark.createDataFrame(
            list(rows), KEY_VALUE_SCHEMA
        ).coalesce(1)

    def test_load_replaces_all_rows_per_key_and_is_idempotent(
        self, spark, tmp_path, pairs
    ):
        table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
        assert table.read().isEmpty()
        table.replace("first", pairs(("a", 1), ("a", 1), ("b", 2), ("b", 3), ("c", 4)))
        table.replace("2", pairs(("b", 5), ("d", 6)), receipts=pairs(("c", 99)))
        table.replace("first", pairs(("a", 0)))

        assert table.loads() == ["first", "2"]
        assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 5), ("d", 6)])
        assert_same_rows(
            table.read(only=pairs(("b", 0)), with_load=True), [("b", 5, "2")]
        )
        assert_same_rows(table.receipts(), [("c", 99)])
        assert table.read(only=pairs()).isEmpty()

    def test_incremental_loads_do_not_read_or_rewrite_other_buckets(
        self, spark, tmp_path
    ):
        def with_value(keys_df, value):
            return keys_df.select(
                col("id").cast("string").alias("key"), value.alias("value")
            )

        table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
        single_key_df = spark.range(0, 1, 1, 1)
        with settings(spark, {BUCKETS_SETTING: 8}):
            table.replace("base", with_value(spark.range(50_000), xxhash64("id")))
        table.replace("1", with_value(single_key_df, lit(1).cast("long")))
        (target_bucket,) = tmp_path.glob("commit=1/*/bucket=*")
        base_files = {
            path: path.read_bytes() for path in tmp_path.glob("commit=0/*/*/part-*")
        }
        # Corrupt the other buckets so that any attempt to read them fails.
        for path in (
            path for path in base_files if path.parent.name != target_bucket.name
        ):
            path.write_bytes(b"unreadable")

        for load_id in range(2, 35):
            table.replace(
                str(load_id), with_value(single_key_df, lit(load_id).cast("long"))
            )
        assert collect_rows(table.read(only=with_value(single_key_df, lit(0)))) == [
            ("0", 34)
        ]
        assert len(base_files) >= 8 and len(list(tmp_path.iterdir())) <= 2 * 9
        for path, content in base_files.items():
            path.write_bytes(content)
        reopened = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
        assert reopened.read().count() == 50_000 and len(reopened.loads()) == 35
        assert {f"file://{path}" for path in base_files} < set(
            reopened.read().inputFiles()
        )

    def test_uncommitted_load_is_not_visible_and_can_be_retried(
        self, spark, tmp_path, pairs
    ):
        table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
        table.replace("base", pairs(("a", 1)))
        with pytest.raises(Exception, match="stopped"):
            table.replace(
                "next", pairs(("a", 2)).where(raise_error("stopped").isNull())
            )
        assert_same_rows(table.read(), [("a", 1)])

        table.replace("next", pairs(("a", 2), ("half", 0)))
        (tmp_path / "commit=1" / "_commit.json").unlink()
        restarted_writer, reader = (
            KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
        )
        assert_same_rows(reader.read(), [("a", 1)])

        restarted_writer.replace("next", pairs(("a", 2)))
        assert_same_rows(reader.read(), [("a", 2)])

    def test_compaction_preserves_data_and_supersedes_old_files(
        self, spark, tmp_path, pairs
    ):
        table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], merge_after=2)
        table.replace("one", pairs(("a", 1), ("b", 1), ("c", 1)))
        table.replace("two", pairs(("a", 2)), receipts=pairs(("b", 2)))
        table.replace("three", pairs(("a", 3)))
        table.replace("four", pairs(("d", 4)))
        table.replace("two", pairs(("a", 0)))

        expected = [("a", 3, "three"), ("c", 1, "one"), ("d", 4, "four")]
        assert_same_rows(table.read(with_load=True), expected)
        assert_same_rows(table.receipts(), [("b", 2)])
        assert not any("commit=0" in path for path in table.read().inputFiles())

    def test_append_is_idempotent_per_load(self, spark, tmp_path, pairs):
        table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)
        for load_id in ("one", "two", "one"):
            table.append(load_id, pairs((load_id, 1)))
        assert_same_rows(table.read(), [("one", 1), ("two", 1)])
        assert_same_rows(table.read_load("two"), [("two", 1)])
        table.append("../elsewhere", pairs())
        assert {path.name for path in tmp_path.iterdir()} == {
            f"commit={n}" for n in range(3)
        }

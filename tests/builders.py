"""Builders for small raw test tables. All horses, people and races are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formline.functions.codes import DEFAULT_LABELS
from formline.schemas import RAW_TABLES

RACE_ID = "202306010101"
HORSE_ID = "2020100001"
SCRAPED_AT = datetime(2024, 1, 1)

_DEFAULT_RUN = {
    "horse_id": HORSE_ID,
    "run_date": "2022/12/04",
    "finish": "2",
    "prize": "210.0",
    "margin": "0.4",
    "weather": "晴",
    "distance": "芝1600",
    "going": "良",
    "race_name": "2歳新馬",
    "field_size": "16",
    "scraped_at": SCRAPED_AT,
}
_DEFAULT_ROWS = {
    "horse_runs": _DEFAULT_RUN,
    "horse_runs_refresh": _DEFAULT_RUN,
    "race_results": {
        "race_id": RACE_ID,
        "horse_id": HORSE_ID,
        "jockey_id": "00412",
        "trainer_id": "01070",
        "owner_id": "000007",
        "finish": "1",
        "bracket": "3",
        "horse_no": "5",
        "horse_name": "アオ",
        "sex_age": "牡3",
        "impost": "55.5",
        "jockey_name": "あか",
        "win_odds": "4.2",
        "popularity": "2",
        "body_weight": "480(+4)",
        "scraped_at": SCRAPED_AT,
    },
    "race_headers": {
        "race_id": RACE_ID,
        "title": "3歳未勝利",
        "scraped_at": SCRAPED_AT,
        "info1": "['ダ右1200m', '天候:晴', 'ダート:良', '発走:10:05']",
        "info2": "['2023年1月5日', '1回中山1日目', '3歳未勝利']",
    },
    "race_payouts": {
        "race_id": RACE_ID,
        "bet_type": "単勝",
        "tickets": "5",
        "payouts": "420",
        "popularities": "2",
    },
    "race_entries": {
        "race_date": date(2024, 6, 15),
        "race_id": RACE_ID,
        "horse_id": HORSE_ID,
    },
    "race_cards": {"race_id": RACE_ID, "fetched_at": SCRAPED_AT},
    "page_fetches": {"kind": "result", "page_key": RACE_ID, "fetched_at": SCRAPED_AT},
}


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table, using defaults for omitted fields and sequential IDs from 1."""
    defaults = _DEFAULT_ROWS.get(name, {})
    records = [
        {"line_id": row_id, "fetch_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(RAW_TABLES[name]))


def build_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), RAW_TABLES[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def build_label_rows() -> list[dict]:
    entries = [
        {"dict_name": name, "label_text": label, "code": code}
        for name, labels in DEFAULT_LABELS.items()
        for code, label in enumerate(labels)
    ]
    return [{"entry_no": index, **entry} for index, entry in enumerate(entries)][::-1]


class _DirtyDataGenerator:
    """Generate rows with occasional malformed values and deliberately skewed keys."""

    JUNK = (
        None,
        "",
        " ",
        "中",
        "3(降)",
        "1.0",
        " 4 ",
        "1,234.5",
        "+2",
        "-3",
        "0",
        "NaN",
        "1e3",
        "1.",
        ".5",
        "５",
        "7\n",
        "\t7",
        "2147483648",
        "9" * 25,
        "😀",
        "---",
        "1 2",
        "'",
        '"\\',
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def cell(self, *choices: object) -> str | None:
        if self.random.random() < 0.12:
            return self.random.choice(self.JUNK)
        return str(self.random.choice(choices))

    def key(self, pattern: str, n_keys: int) -> str:
        """Return a random key, choosing the same hot key about a third of the time."""
        return pattern % (
            0 if self.random.random() < 1 / 3 else self.random.randrange(n_keys)
        )

    def id(self, pattern: str, n_keys: int) -> str:
        return self.cell(self.key(pattern, n_keys)) or "?"

    def day(self) -> date:
        return date(2022, 9, 1) + timedelta(days=int(self.key("%d", 120)) * 5)

    def scraped(self) -> datetime:
        return datetime(2024, 6, 13) + timedelta(
            self.random.choice([-400, -200, -9, -1, 0, 2])
        )

    def run(self) -> dict:
        day = self.day()
        return {
            "horse_id": self.id("2%09d", 70),
            "run_date": self.cell(
                f"{day:%Y/%m/%d}", f"{day.year}/{day.month}-{day.day}", day
            ),
            "finish": self.cell(*range(1, 6)),
            "prize": self.cell("-", "", "10.1", "2,000.7", "33"),
            "margin": self.cell("-0.2", "0.0", "1.3"),
            "weather": self.cell("晴", "小雨", "霧"),
            "distance": self.cell("芝1600", "ダ1200", "障", "1800"),
            "going": self.cell("良", "良 ", "不良"),
            "race_name": self.cell("賞(GIII)", "GI新馬", "(GII)", "A1", "３勝クラス"),
            "field_size": self.cell(8, 16),
            "scraped_at": self.scraped(),
        }

    def result(self) -> dict:
        return {
            "race_id": self.id("202305%06d", 90),
            "horse_id": self.cell(self.key("2%09d", 80)),
            "jockey_id": self.cell(self.key("%05d", 9)),
            "trainer_id": self.cell(self.key("%05d", 9)),
            "owner_id": self.cell(self.key("%06d", 9)),
            **{
                name: self.cell(*range(1, 12))
                for name in ("finish", "horse_no", "popularity")
            },
            "bracket": self.cell(1, 8),
            "sex_age": self.cell("牡3", "セ10", "騸4", "牝", "牝 5.0"),
            "impost": self.cell(55, " 57.5 ", "未定"),
            "jockey_name": self.cell("あか", "あお", "Ａ", "a", "A", "￮"),
            "win_odds": self.cell("1.5", "12.0", "1,024.5"),
            "body_weight": self.cell(
                "480(+4)", "472(前計不)", "計不", "468", "(2)(3)", "1)(-2"
            ),
            "scraped_at": self.scraped(),
        }

    def header(self, race_id: str) -> dict:
        day, choice = self.day(), self.random.choice
        date_text = choice(
            [f"{day.year}年{day.month}月{day.day}日"] * 8 + ["2023年2月30日", "昨年"]
        )
        course = choice(
            ["ダ右1200m", "芝左1600m", "障芝3000m", "芝右内2周3600m", "ダ右m", "900m"]
        )
        going = choice(
            ["'ダート:良'", "'芝:稍重', 'ダート:重'", "'障害:不良'", "'芝:'"]
        )
        meeting = choice(["1回中山1日目", "10回東京2日目", "1回京"])
        conditions = choice(["3歳以上1勝クラス", "4歳以上　オープン", "2歳", "混合"])
        return {
            "race_id": race_id,
            "title": self.cell("賞(GII)", "特別", ' "a"\t\\\r\n未勝利 '),
            "info1": self.cell(
                f"['{course}', '天候:{choice(['晴', '', '霧'])}', {going}]"
            ),
            "info2": self.cell(f"['{date_text}', '{meeting}', '{conditions}']"),
            "scraped_at": self.scraped(),
        }

    def payout(self) -> dict:
        return {
            "race_id": self.id("202305%06d", 70),
            "bet_type": self.cell("単勝", "複勝", "馬連"),
            "tickets": self.cell("3", "1  10 ", "03 2"),
            "payouts": self.cell("1,590", " 110 2,330", "返還 120", "150"),
            "popularities": self.cell("1", "4 2", "2 1 9"),
        }

    def event(self) -> dict:
        event_time = SCRAPED_AT + timedelta(microseconds=int(self.key("%d", 200)))
        return {
            "event_id": self.random.randrange(300),
            "user_id": self.random.choice([int(self.key("%d", 40))] * 9 + [None]),
            "ts": self.random.choice([event_time] * 9 + [None]),
            "value": self.random.choice(
                [None, float("nan"), float("-inf"), 1e30, 0.1, 2.5, 7.0]
            ),
        }


def write_dirty_tables(folder: Path, seed: int) -> str:
    """Write raw tables with malformed values, duplicates, ties, pedigree cycles and hot keys."""
    generator = _DirtyDataGenerator(seed)
    race_ids = [f"202305{number:06d}" for number in range(80)] + [
        "",
        "2023",
        "x" * 12,
        "１" * 12,
    ]
    return write_tables(
        folder,
        code_labels=build_label_rows(),
        horse_runs=[generator.run() for _ in range(5000)] + [generator.run()] * 30,
        horse_runs_refresh=[generator.run() for _ in range(60)]
        + [generator.run() | {"horse_id": "2000000000"} for _ in range(800)],
        race_results=[generator.result() for _ in range(1500)],
        race_headers=[generator.header(race_id) for race_id in race_ids],
        race_payouts=[generator.payout() for _ in range(600)],
        race_entries=[
            {
                "race_date": generator.day(),
                "race_id": generator.id("%d", 5),
                "horse_id": generator.id("2%09d", 80),
            }
            for _ in range(200)
        ],
        horse_parents=[
            {
                "horse_id": f"2{number:09d}",
                "sire_id": generator.cell(generator.key("2%09d", 90)),
                "dam_id": generator.cell(generator.key("2%09d", 90)),
            }
            for number in range(1, 75)
        ]
        + [
            {"horse_id": horse, "sire_id": sire}
            for horse, sire in ("ab", "bc", "ca", "da", "ee")
        ],
        events=[generator.event() for _ in range(900)],
        page_fetches=[
            {
                "kind": generator.random.choice(
                    ["result", "horse", "Result", "", "a/b", "血統"]
                ),
                "page_key": generator.key("%d", 9),
                "fetched_at": generator.scraped(),
                "content": generator.random.choice(
                    [None, b"", generator.random.randbytes(5)]
                ),
            }
            for _ in range(400)
        ],
    )

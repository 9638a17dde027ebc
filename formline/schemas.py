"""Schema definitions for the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``base``."""
    return StructType([*base.fields, *schema(**columns).fields])


# Raw column names mapped to their table headers on result pages and horse pages.
RESULT_HEADERS = {
    "finish": "着順",
    "bracket": "枠番",
    "horse_no": "馬番",
    "horse_name": "馬名",
    "sex_age": "性齢",
    "impost": "斤量",
    "jockey_name": "騎手",
    "race_time": "タイム",
    "margin": "着差",
    "win_odds": "単勝",
    "popularity": "人気",
    "body_weight": "馬体重",
    "trainer_name": "調教師",
}
RUN_HEADERS = {
    "run_date": "日付",
    "finish": "着順",
    "prize": "賞金",
    "margin": "着差",
    "weather": "天気",
    "distance": "距離",
    "going": "馬場",
    "race_name": "レース名",
    "field_size": "頭数",
}
RESULT_IDS = ("race_id", "horse_id", "jockey_id", "trainer_id", "owner_id")
PAYOUT_CELLS = ("bet_type", "tickets", "payouts", "popularities")

_RAW_RUNS = schema(
    horse_id=TEXT, **dict.fromkeys(RUN_HEADERS, TEXT), scraped_at=TIMESTAMP
)
_FETCHES = schema(
    fetch_id=LONG, kind=TEXT, page_key=TEXT, fetched_at=TIMESTAMP, content=BYTES
)
_CARDS = schema(fetch_id=LONG, race_id=TEXT, fetched_at=TIMESTAMP, html=TEXT)

RAW_TABLES = {
    "calendar_pages": schema(page_key=TEXT, content=BYTES),
    "code_labels": schema(entry_no=LONG, dict_name=TEXT, label_text=TEXT, code=INT),
    "events": schema(event_id=LONG, user_id=LONG, ts=TIMESTAMP, value=DOUBLE),
    "horse_parents": schema(horse_id=TEXT, horse_name=TEXT, sire_id=TEXT, dam_id=TEXT),
    "horse_runs": _RAW_RUNS,
    "horse_runs_refresh": _RAW_RUNS,
    "meeting_cards": _CARDS,
    "page_fetches": _FETCHES,
    "pedigree_fetches": _FETCHES,
    "race_cards": _CARDS,
    "race_entries": schema(race_date=DATE, race_id=TEXT, horse_id=TEXT),
    "race_headers": schema(
        race_id=TEXT, title=TEXT, info1=TEXT, info2=TEXT, scraped_at=TIMESTAMP
    ),
    "race_payouts": schema(race_id=TEXT, **dict.fromkeys(PAYOUT_CELLS, TEXT)),
    "race_results": schema(
        line_id=LONG,
        **dict.fromkeys([*RESULT_IDS, *RESULT_HEADERS], TEXT),
        scraped_at=TIMESTAMP,
    ),
}

RESULTS = schema(
    **dict.fromkeys(RESULT_IDS, LONG),
    rank=INT,
    umaban=INT,
    wakuban=INT,
    tansho_odds=DOUBLE,
    popularity=INT,
    impost=DOUBLE,
    sex=INT,
    age=INT,
    weight=INT,
    weight_diff=DOUBLE,
)
RACE_INFO = schema(
    race_id=LONG,
    date=DATE,
    race_type=INT,
    around=INT,
    course_len=INT,
    weather=INT,
    ground_state=INT,
    race_class=INT,
    place=INT,
)
HISTORY = schema(
    horse_id=LONG,
    date=DATE,
    rank=INT,
    prize=DOUBLE,
    rank_diff=DOUBLE,
    weather=INT,
    race_type=INT,
    course_len=INT,
    ground_state=INT,
    race_class=INT,
    n_horses=INT,
)


def get_column_types(*names: str) -> dict[str, DataType]:
    """Map each distinct column name to its type in the cleaned results or race info schema."""
    types = {field.name: field.dataType for field in [*RESULTS, *RACE_INFO]}
    return {name: types[name] for name in names}


# Expected unique keys: a runner is a horse in a race, and a run is a horse on a date.
RUNNER_KEY = ["race_id", "horse_id"]
RUN_KEY = ["horse_id", "date"]
ENTRY_KEY = ["date", "race_id", "horse_id"]
PAGE_KEY = ["kind", "page_key"]
# Sort order for fetches; fetch_id breaks ties within the same second.
FETCH_ORDER = ["fetched_at", "fetch_id"]

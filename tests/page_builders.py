"""Builders for synthetic HTML test pages in the layouts that the jobs parse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from tests.builders import RACE_ID

FULL_CONDITIONS_LINE = "15:40発走 / 芝2200m (右) / 天候:曇 / 馬場:重"


def table(
    headers: Sequence[str], rows: Iterable[Sequence[object]], css_class: str = ""
) -> str:
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<table class="{css_class}"><tr>{head}</tr>{body}</table>'


def build_result_page(*finishers: tuple[int, object]) -> str:
    """Build a race result page from (horse ID, finish position) pairs."""
    rows = [
        (position, f'<a href="/horse/{horse_id:010d}/">ウマ</a>')
        for horse_id, position in finishers
    ]
    return table(["着 順", "馬名"], rows, "race_table_01 wide")


def build_horse_page(*runs: tuple[str, object]) -> str:
    """Build a horse page from (race date, finish position) pairs."""
    return table(["生年"], [["2020年"]]) + table(["日付", "着順"], runs)


def build_card_page(
    *runners: tuple[int, object], line: str = FULL_CONDITIONS_LINE, title: str = "特別"
) -> str:
    """Build a race card page from (horse ID, odds) pairs."""
    rows = [
        (
            1,
            horse_number,
            "",
            f'<a href="https://x.example/horse/{horse_id:010d}">ウマ</a>',
            "牝4",
            55,
        )
        + ("", "", "470(-8)", odds, horse_number, "")
        for horse_number, (horse_id, odds) in enumerate(runners, start=1)
    ]
    heading = f"<h1>{title}</h1><div>{line}</div><div>オープン</div>"
    return f'<div class="RaceList_Item02">{heading}</div>' + table(
        ["枠"], rows, "Shutuba_Table"
    )


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2024, 6, 1) + timedelta(minutes=minute)


def build_fetch_record(
    fetch_id: int, kind: str, page_key: str, minute: int, html: str | None
) -> dict:
    return {
        "fetch_id": fetch_id,
        "kind": kind,
        "page_key": page_key,
        "fetched_at": timestamp_at_minute(minute),
        "content": None if html is None else html.encode("euc_jp"),
    }


def build_card_record(
    fetch_id: int, minute: int, html: str | None, race_id: str = RACE_ID
) -> dict:
    return {
        "fetch_id": fetch_id,
        "race_id": race_id,
        "fetched_at": timestamp_at_minute(minute),
        "html": html,
    }

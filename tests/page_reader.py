"""Reference page parser used to validate the output of the Spark jobs.

It is slow but shares no code with the library: it builds a full element tree with the standard
library's HTML parser and traverses it in plain Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

_CLOSED_BY = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
    "li": {"li"},
    "p": {"p"},
}


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def all(self, *tags: str, css_class: str | None = None) -> list[Element]:
        return [
            element
            for element in self._descendants()
            if (not tags or element.tag in tags)
            and (
                css_class is None
                or css_class in (element.attributes.get("class") or "").split()
            )
        ]

    def first(self, tag: str, css_class: str | None = None) -> Element | None:
        return next(iter(self.all(tag, css_class=css_class)), None)

    def _descendants(self) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child._descendants()

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    @property
    def cell_text(self) -> str | None:
        return re.sub(r"\s+", " ", self.text).strip() or None

    @property
    def hrefs(self) -> list[str]:
        return [
            a.attributes["href"] or "" for a in self.all("a") if "href" in a.attributes
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("page")]

    def _close(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            return self.handle_data(" ")
        self._close(_CLOSED_BY.get(tag, set()))
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            self.open[-1].children.append(data)


def parse(page: bytes | str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(
        page.decode("euc_jp", "replace") if isinstance(page, bytes) else page or ""
    )
    builder.close()
    return builder.open[0]


@dataclass
class Table:
    headers: list
    rows: list[tuple[list, list]]
    written: list[tuple[int, Element]]

    def cell(self, cells: list, header: str) -> str | None:
        return (
            get_or_none(cells, self.headers.index(header))
            if header in self.headers
            else None
        )


def lay_out(table: Element | None) -> Table:
    parsed_table, grid = Table([], [], []), {}
    for y, row in enumerate(table.all("tr") if table else []):
        cells = row.all("td", "th")
        for cell in cells:
            x = next(x for x in range(10_000) if (y, x) not in grid)
            parsed_table.written.append((x, cell))
            for row_offset in range(int(cell.attributes.get("rowspan", 1))):
                for col_offset in range(int(cell.attributes.get("colspan", 1))):
                    grid[y + row_offset, x + col_offset] = cell.cell_text
        width = max((x + 1 for row_idx, x in grid if row_idx == y), default=0)
        texts = [grid.pop((y, x), None) for x in range(width)]
        if not parsed_table.rows and {cell.tag for cell in cells} == {"th"}:
            parsed_table.headers = [
                text.replace(" ", "") if text else None for text in texts
            ]
        else:
            parsed_table.rows.append((texts, row.hrefs))
    return parsed_table


def get_or_none(values: list, index: int):
    return values[index] if index < len(values) else None


def search(pattern: str, text: str | None) -> str | None:
    match = re.search(pattern, text or "", re.DOTALL)
    return match[match.lastindex or 0] if match else None


def number(text: str | None, numeric_type: type = int):
    cleaned = (text or "").replace(",", "").strip(" ")
    return (
        numeric_type(float(cleaned))
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cleaned)
        else None
    )


def parse_stored_pages(fetches: list[dict], kind: str) -> dict[str, Element]:
    """Parse the latest non-empty fetch of each page of this kind (earliest for result pages)."""
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    content_by_key = {}
    for fetch in reversed(sorted_fetches) if kind == "result" else sorted_fetches:
        if fetch["kind"] == kind and fetch["content"]:
            content_by_key[fetch["page_key"]] = fetch["content"]
    return {key: parse(content) for key, content in content_by_key.items()}


def extract_table_rows(fetches: list[dict]) -> Iterator[tuple]:
    for kind in {fetch["kind"] for fetch in fetches}:
        for key, page in parse_stored_pages(fetches, kind).items():
            for table_idx, table in enumerate(map(lay_out, page.all("table"))):
                for row_idx, row in enumerate(table.rows):
                    yield kind, key, table_idx, row_idx, table.headers, *row


def extract_meeting_days(calendars: list[dict]) -> set[str]:
    days = set()
    for calendar in calendars:
        table = parse(calendar["content"]).first("table", "Calendar_Table")
        if table and "202301" <= calendar["page_key"] <= "202406":
            days |= {search("kaisai_date=([0-9]{8})", href) for href in table.hrefs}
    return days - {None}


def extract_race_ids(fetches: list[dict], days: set[str]) -> set[tuple[str, str]]:
    listed_races = {
        (key[:8], search("race_id=([0-9]{12})", get_or_none(item.hrefs, 0)))
        for key, page in parse_stored_pages(fetches, "race_list").items()
        for item in page.all(css_class="RaceList_DataItem")
    }
    return {(day, race_id) for day, race_id in listed_races if day in days and race_id}


def extract_entered_horses(fetches: list[dict], day: str) -> set[tuple[int, int]]:
    race_ids = {race_id for _, race_id in extract_race_ids(fetches, {day})}
    entries = {
        (key, search("[0-9]{10}", get_or_none(cell.hrefs, 0)))
        for key, page in parse_stored_pages(fetches, "entry").items()
        for cell in page.all("td", css_class="Horse_Info")
    }
    return {
        (int(race), int(horse)) for race, horse in entries if race in race_ids and horse
    }


def results(fetches: list[dict]) -> Iterator[tuple]:
    headers = (
        "着順 枠番 馬番 馬名 性齢 斤量 騎手 タイム 着差 単勝 人気 馬体重 調教師".split()
    )
    for key, page in parse_stored_pages(fetches, "result").items():
        table = lay_out(page.first("table", "race_table_01"))
        for row_idx, (cells, hrefs) in enumerate(table.rows):
            ids = [
                search(
                    "[0-9]" * digits,
                    get_or_none([h for h in hrefs if h.startswith(f"/{role}/")], 0),
                )
                for role, digits in (
                    ("horse", 10),
                    ("jockey", 5),
                    ("trainer", 5),
                    ("owner", 6),
                )
            ]
            yield key, row_idx, *ids, *(table.cell(cells, header) for header in headers)


def extract_race_headers(fetches: list[dict]) -> Iterator[tuple]:
    for key, page in parse_stored_pages(fetches, "result").items():
        intro = page.first("div", "data_intro")
        if intro and intro.all("h1") and len(intro.all("p")) >= 2:
            info1_text, info2_text = (
                paragraph.text for paragraph in intro.all("p")[:2]
            )
            info1 = re.findall(r"[\w:]+", info1_text.replace(" ", ""))
            yield key, intro.first("h1").text, info1, re.findall(r"\w+", info2_text)


def extract_payouts(fetches: list[dict]) -> Iterator[tuple]:
    for key, page in parse_stored_pages(fetches, "result").items():
        tables = map(lay_out, page.all("table", css_class="pay_table"))
        for row_idx, (cells, _) in enumerate(
            row for table in tables for row in table.rows
        ):
            yield key, row_idx, *(get_or_none(cells, col_idx) for col_idx in range(4))


def extract_horse_histories(fetches: list[dict]) -> Iterator[tuple]:
    headers = "日付 着順 賞金 着差 天気 距離 馬場 レース名 頭数".split()
    for key, page in parse_stored_pages(fetches, "horse").items():
        tables = [
            t
            for t in map(lay_out, page.all("table"))
            if {"日付", "着順"} <= set(t.headers)
        ]
        for row_idx, (cells, _) in enumerate(tables[0].rows if tables else []):
            yield key, row_idx, *(tables[0].cell(cells, header) for header in headers)


def extract_pedigrees(fetches: list[dict]) -> Iterator[tuple]:
    for key, page in parse_stored_pages(fetches, "pedigree").items():
        source_cells = lay_out(page.first("table", "blood_table")).written
        for cell_idx, (x, cell) in enumerate(source_cells):
            slot = sum(prev_x == x for prev_x, _ in source_cells[:cell_idx])
            yield key, x + 1, slot, search(
                "[0-9]{10}", get_or_none(cell.hrefs, 0)
            ), cell.cell_text


def extract_card_rows(cards: list[dict], codes: dict) -> Iterator[tuple]:
    for card in cards:
        if not re.fullmatch("[0-9]{12}", card["race_id"]):
            continue
        table = lay_out(parse(card["html"]).first("table", "Shutuba_Table"))
        for row_idx, (cells, hrefs) in enumerate(table.rows):
            cells = [cell or "" for cell in cells] + [""] * 11
            ids = [
                number(
                    search(
                        "[0-9]" * digits,
                        get_or_none([h for h in hrefs if f"/{role}/" in h], 0),
                    )
                )
                for role, digits in (("horse", 10), ("jockey", 5), ("trainer", 5))
            ]
            if number(cells[1]) is not None:
                yield (
                    card["fetch_id"],
                    row_idx,
                    int(card["race_id"]),
                    *ids,
                    number(cells[1]),
                    number(cells[0]),
                    number(cells[9], float),
                    number(cells[10]),
                    number(cells[5], float),
                    codes["sex"].get(cells[4][:1]),
                    number(cells[4][1:]),
                    number(search("[0-9]+", cells[8])),
                    number(search(r"\((.*)\)", cells[8]), float),
                )


def extract_card_conditions(cards: list[dict], codes: dict) -> Iterator[tuple]:
    class_regex = "|".join(codes["race_class"])
    for card in cards:
        header = parse(card["html"]).first("div", "RaceList_Item02")
        if not (header and header.all("h1") and len(header.all("div")) >= 2):
            continue
        conditions_text = header.all("div")[0].text.replace(" ", "")
        tokens = re.findall(r"[\w:]+", conditions_text) + [""] * 3
        surface = codes["race_type"].get(tokens[1][:1])
        direction = None if surface == 2 else codes["around"].get(tokens[2][:1])
        required = (
            number(search("[0-9]+", tokens[1])),
            codes["weather"].get(search(r"天候:(\w+)", conditions_text)),
            codes["ground_state"].get(search(r"馬場:(\w+)", conditions_text)),
        )
        label = search(class_regex, header.first("h1").text) or search(
            class_regex, header.all("div")[1].text
        )
        is_complete = None not in (surface, *required) and (
            surface == 2 or direction is not None
        )
        if is_complete and re.fullmatch("[0-9]{12}", card["race_id"]):
            yield (
                card["fetch_id"],
                int(card["race_id"]),
                surface,
                direction,
                *required,
                codes["race_class"].get(label),
                int(card["race_id"][4:6]),
            )

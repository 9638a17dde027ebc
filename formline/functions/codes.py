"""Label encoding with ordered label-to-code dictionaries, applied as map literals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    try_element_at,
    when,
)

from formline.functions.text import ColumnOrName, as_column, literal_pattern

# Labels used on Japanese racing pages. Codes are zero-based and follow this order. A label must
# precede any label that is a prefix of it (GIII, GII, GI), or a search would never match it.
DEFAULT_LABELS = {
    "sex": ("牡", "牝", "セ"),
    "race_type": ("ダ", "芝", "障"),
    "around": ("右", "左", "直"),
    "weather": ("晴", "曇", "小雨", "雨", "小雪", "雪"),
    "ground_state": ("良", "稍重", "重", "不良"),
    "race_class": (
        "新馬",
        "未勝利",
        "1勝クラス",
        "2勝クラス",
        "3勝クラス",
        "オープン",
        "GIII",
        "GII",
        "GI",
    ),
}


@dataclass(frozen=True)
class Codebook:
    """Named label-to-code mappings. Labels match exactly: no trimming, case or width folding."""

    dictionaries: Mapping[str, Mapping[str, int]]

    @classmethod
    def default(cls) -> Codebook:
        return cls(
            {
                name: {label: code for code, label in enumerate(labels)}
                for name, labels in DEFAULT_LABELS.items()
            }
        )

    def encode(self, name: str, label: ColumnOrName, *, strict: bool = False) -> Column:
        """Map a label to its code. Unknown labels return null, or fail the job if ``strict``."""
        label = as_column(label)
        pairs = [
            lit(part)
            for pair in self.dictionaries.get(name, {}).items()
            for part in pair
        ]
        code = (
            try_element_at(create_map(*pairs), label)
            if pairs
            else lit(None).cast("int")
        )
        if not strict:
            return code
        error_message = format_string(
            "Dictionary %s has no label '%s'", lit(name), label
        )
        return coalesce(code, when(label.isNotNull(), raise_error(error_message)))

    def search(self, name: str, *texts: ColumnOrName) -> Column:
        """Return the code of the leftmost label in the first text that contains one.

        If several labels match at the same position, the first in the dictionary takes precedence.
        """
        labels = {
            label: code
            for label, code in self.dictionaries.get(name, {}).items()
            if label
        }
        if not labels:
            return lit(None).cast("int")
        # A lookahead on the first character avoids trying every label at most positions.
        first_chars = "".join(f"\\x{{{ord(label[0]):x}}}" for label in labels)
        pattern = f"(?=[{first_chars}])(?:{'|'.join(map(literal_pattern, labels))})"
        codebook = Codebook({name: labels})
        return coalesce(
            *(codebook.encode(name, regexp_extract(text, pattern, 0)) for text in texts)
        )

"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two places between its units, a unit being a run of ASCII letters or one other character.
One match of the whole text captures every unit, and the ends of the captures are all places where a cut
may fall.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The number of units, and the characters before the earlier and the later cut."""
    rows = []
    for text, *drawn in zip(texts.to_pylist(), first.to_pylist(), second.to_pylist(), strict=True):
        ends = [0, *_UNITS.fullmatch(text).ends(1)]
        low, high = sorted(h % len(ends) for h in drawn)
        rows.append((len(ends) - 1, ends[low], ends[high]))
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "low", "high"])


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Adds each document's rearranged text and how it was made; input columns with these names are replaced.

    ``n`` is the number of units, ``form`` one of plain (the text as it is), psm (prefix, suffix, middle) and
    spm (suffix, prefix, middle), ``prefix_chars`` and ``middle_chars`` are lengths in characters, null if
    plain, and ``output`` is the new text. Cuts and forms follow from ``seed`` and the key alone, so a rerun
    gives the same output. Null texts count as empty; a null key counts as an empty one. Empty texts, and
    texts that hold a marker, stay plain. A task needs about 150 bytes of memory for each character of the
    longest text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (whole == "") | marked | (drawn[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(drawn[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cut = docs.withColumn("_cuts", F.arrow_udf(_cuts, "n long, low long, high long")(whole, drawn[0], drawn[1]))

    low, high = F.col("_cuts.low").cast("int"), F.col("_cuts.high").cast("int")
    prefix, middle = F.substr(whole, F.lit(1), low), F.substr(whole, low + 1, high - low)
    suffix = F.substr(whole, high + 1)
    output = (
        F.when(form == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(form == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(whole)
    )
    added = {
        "n": F.col("_cuts.n"), "form": form, "prefix_chars": F.when(form != PLAIN, F.col("_cuts.low")),
        "middle_chars": F.when(form != PLAIN, F.col("_cuts.high") - F.col("_cuts.low")), "output": output,
    }
    return cut.withColumns(added).drop("_cuts")


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""

    def between(first: str, last: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(last), F.lit(1)), F.lit(first), F.lit(2))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )

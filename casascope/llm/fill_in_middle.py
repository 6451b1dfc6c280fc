"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is cut into lines, and these into prefix, middle and suffix. A model that reads prefix and suffix and
then writes the middle learns to fill gaps. Whole batches are cut and put together again by Arrow's own
functions: lines become one long list, each with the document it belongs to and its number there, and
what is to stand together is picked by these numbers and joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Texts are worked on in parts of at most so many bytes, unless one alone is longer.
BYTES_AT_ONCE = 1 << 24


TEXT = pa.large_string()


def _glue(*parts: pa.Array | str) -> pa.Array:
    """The ``parts`` of each row put together; those given as one text are the same in all rows."""
    columns = [pa.scalar(part, TEXT) if isinstance(part, str) else part for part in parts]
    return pc.binary_join_element_wise(*columns, pa.scalar("", TEXT))


class Lines(NamedTuple):
    """The lines of many texts in one array, line breaks included."""

    values: pa.Array
    owner: np.ndarray  # number of the text that a line belongs to
    ordinal: np.ndarray  # number of the line in it
    counts: np.ndarray  # lines of each text

    def joined(self, chosen: np.ndarray) -> pa.Array:
        """For each text, those of its lines that are ``chosen``, put together."""
        sizes = np.bincount(self.owner[chosen], minlength=len(self.counts))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, self.values.filter(pa.array(chosen))), pa.scalar("", TEXT))


def split_lines(texts: pa.Array) -> Lines:
    """Cut ``texts``, none of them null, after every line break."""
    parts = pc.split_pattern(texts.cast(TEXT), "\n")
    owner = pc.list_parent_indices(parts).to_numpy()
    sizes = pc.list_value_length(parts).to_numpy()
    ordinal = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    is_last = ordinal == sizes[owner] - 1
    values = pc.list_flatten(parts)
    ended = _glue(values, pc.if_else(pa.array(is_last), "", "\n").cast(TEXT))
    # After the last line break of a text comes no further line.
    real = ~is_last | pc.not_equal(values, "").to_numpy(zero_copy_only=False)
    return Lines(ended.filter(pa.array(real)), owner[real], ordinal[real], np.bincount(owner[real], minlength=len(texts)))


def rearrange(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.StructArray:
    """The rearranged texts with their number of lines and the characters in prefix and middle.

    A text with n lines is cut after ``one`` and ``other`` modulo n + 1 of them. ``forms`` holds ``psm``,
    ``spm`` or ``plain`` for each text; plain ones stay as they are.
    """
    lines = split_lines(texts)
    cuts = np.sort([column.to_numpy(zero_copy_only=False) % (lines.counts + 1) for column in (one, other)], axis=0)
    first, second = cuts[0][lines.owner], cuts[1][lines.owner]
    prefix = lines.joined(lines.ordinal < first)
    middle = lines.joined((lines.ordinal >= first) & (lines.ordinal < second))
    suffix = lines.joined(lines.ordinal >= second)
    psm = _glue(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    spm = _glue(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    moved = pc.if_else(pc.equal(forms, "psm"), psm, spm)
    plain = pc.equal(forms, "plain")
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays([
        pc.if_else(plain, texts.cast(TEXT), moved).cast(pa.string()),
        pa.array(lines.counts, pa.int64()),
        *(pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)),
    ], ["output", "n", "prefix_chars", "middle_chars"])


def _parts(texts: pa.Array) -> list[slice]:
    """Stretches of ``texts`` that hold about ``BYTES_AT_ONCE``, or one longer text; one at least."""
    number = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    starts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(texts)]
    return [slice(a, b) for a, b in zip(starts, starts[1:]) if b > a] or [slice(0)]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 100,
    percent_suffix_first: int = 50,
    seed: int = 7,
) -> DataFrame:
    """One row per document: its id, ``form``, rearranged text ``output``, and what went where.

    ``percent`` of the documents are rearranged, of these ``percent_suffix_first`` with the suffix before the prefix
    (``spm``) and the others with the prefix first (``psm``). Cuts and choices depend on ``seed`` and the id only, so that
    every run gives the same texts. ``n`` is the number of lines, ``prefix_chars`` and ``middle_chars`` the length of
    these parts, null for ``plain`` texts, which stay as they are: those left out by ``percent``, empty ones, and those that
    hold a marker themselves.

    Null texts count as empty. Repeated rows give equal rows; rows with a null id are all cut by the same numbers. An
    empty table gives an empty result.
    """
    @F.arrow_udf("struct<output: string, n: long, prefix_chars: long, middle_chars: long>")
    def rearranged(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([rearrange(*(c[part] for c in columns)) for part in _parts(columns[0])])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (numbers[2] % 100 >= percent), "plain")
        .when(numbers[3] % 100 < percent_suffix_first, "spm").otherwise("psm")
    )
    return (
        docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), drawn.alias("drawn"))
        .select("id", "text", form.alias("form"), numbers[0].alias("one"), numbers[1].alias("other"))
        .select("id", "form", rearranged("text", "form", "one", "other").alias("made"))
        .select(F.col("id").alias(id_column), "form", "made.*")
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )

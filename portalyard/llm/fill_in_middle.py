"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Each text is split at two unit boundaries, and the middle segment is moved to the end. Split points are sampled as unit
indices and converted to code point offsets with an indexable skip list. All randomness comes from a hash of the seed
and ``doc_id``, so the output is deterministic regardless of partitioning. There is no shuffle, and the Python UDF
returns only three integers per text; slicing and concatenation run in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalyard.llm.batches import (
    arrow_type,
    slice_by_bytes,
    sanitize_text,
    with_struct_fields,
)
from portalyard.llm.hashing import RaggedArray, counts_to_offsets, utf8_bytes
from portalyard.llm.skip_list import SkipLists

_SPLIT_SCHEMA = "n_units bigint, prefix_chars bigint, middle_chars bigint"


def _is_inside_word(leads: np.ndarray) -> np.ndarray:
    is_letter = (leads | 0x20) - ord("a") < 26
    return is_letter[:-1] & is_letter[1:]


# Per unit type, a function that takes the UTF-8 lead bytes and flags adjacent code points that are in the same unit.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "token": _is_inside_word,
    "line": lambda leads: leads[:-1] != ord("\n"),
    "character": lambda leads: np.zeros_like(leads[1:], bool),
}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle segments.

    No sentinel may overlap itself or another, so splitting a text can never produce a spurious one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if is_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(f"These sentinels can overlap: {tokens}")


def unit_widths(texts: pa.Array, unit: str) -> RaggedArray:
    """Return the length in code points of every unit in each text. See :data:`UNITS` for the unit types."""
    data = utf8_bytes(texts).values
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    lead_bytes = data[data & 0xC0 != 0x80]
    is_unit_start = np.ones(len(lead_bytes) + 1, bool)
    is_unit_start[1:-1] = ~UNITS[unit](lead_bytes)
    is_unit_start[offsets] = True
    starts = np.flatnonzero(is_unit_start)
    return RaggedArray(np.diff(starts), starts.searchsorted(offsets))


def _choose_split_points(unit: str, first_draw: Column, second_draw: Column) -> Column:
    split_type = arrow_type(_SPLIT_SCHEMA)

    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            for rows in slice_by_bytes(texts):
                index = SkipLists(unit_widths(texts[rows], unit))
                ranks = np.sort(
                    [draw[rows].to_numpy() % (index.n_units + 1) for draw in draws],
                    axis=0,
                )
                start, end = index.offsets(
                    np.tile(np.arange(ranks.shape[1]), 2), ranks.ravel()
                ).reshape(ranks.shape)
                yield pa.StructArray.from_arrays(
                    [index.n_units, start, end - start], type=split_type
                )

    return F.arrow_udf(compute_splits, _SPLIT_SCHEMA)(
        sanitize_text(), first_draw, second_draw
    )


def with_fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "token",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the FIM columns ``form``, ``sample``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are transformed. Of those, ``suffix_first_percent`` use the ``spm`` format (suffix, prefix,
    middle) and the rest use ``psm``. Each segment follows its sentinel and may be empty. The remaining texts stay
    ``plain`` with null lengths, as do null texts, empty texts and texts that contain a sentinel. :func:`restored`
    inverts every format exactly.

    ``unit`` is ``token`` (a run of ASCII letters, or any other single code point), ``line`` or ``character``.
    Rows with the same ID get the same random draws, and a null ID is treated as an empty string. Use a different
    ``seed`` for each epoch.
    """
    if unit not in UNITS:
        raise ValueError(f"A unit is one of {', '.join(UNITS)}, not {unit!r}.")
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    *split_draws, fim_draw, order_draw = (
        F.conv(digest.substr(i, 8), 16, 10).cast("bigint") for i in (1, 9, 17, 25)
    )

    text = sanitize_text()
    start = F.col("prefix_chars").cast("int")
    length = F.col("middle_chars").cast("int")
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    is_plain = (text == "") | (fim_draw % 100 >= percent) | has_sentinel
    form = (
        F.when(is_plain, "plain")
        .when(order_draw % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    splits_df = with_struct_fields(
        documents, _choose_split_points(unit, *split_draws)
    ).withColumn("form", form)

    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, start))
    middle = F.concat(F.lit(sentinels.middle), F.substr(text, start + 1, length))
    suffix = F.concat(F.lit(sentinels.suffix), F.substr(text, start + length + 1))
    sample = _select_by_format(
        F.col("form"),
        text,
        F.concat(prefix, suffix, middle),
        F.concat(suffix, prefix, middle),
    )
    lengths = {
        name: F.when(F.col("form") != "plain", F.col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    return splits_df.withColumns({"sample": sample, **lengths})


def restored(
    sample: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a FIM sample and its format."""

    def parse_segments(*tokens: str) -> list[Column]:
        context, middle = (
            F.split_part(sample, F.lit(sentinels.middle), F.lit(part_num))
            for part_num in (1, 2)
        )
        first, second = (
            F.split_part(context, F.lit(tokens[1]), F.lit(part_num))
            for part_num in (1, 2)
        )
        return [F.substr(first, F.lit(len(tokens[0]) + 1)), middle, second]

    psm = parse_segments(sentinels.prefix, sentinels.suffix)
    spm = parse_segments(sentinels.suffix, sentinels.prefix)
    return _select_by_format(form, sample, F.concat(*psm), F.concat(*reversed(spm)))


def _select_by_format(form: Column, plain: Column, psm: Column, spm: Column) -> Column:
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(plain)

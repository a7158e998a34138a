"""Generate fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using a regex with counted quantifiers.

For a text of ``n`` units, two split points ``a <= b`` are sampled. A per-row pattern,
``(unit{a}+)(unit{b-a}+)(rest)``, captures the prefix, middle and suffix in one match, and the replacement reorders
them. The quantifiers are possessive, so the matcher keeps no backtracking state and its stack does not grow with
the text length. The whole transformation is a single projection in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.llm.blobs import pack_row, unpack_row_with_results
from placegauge.llm.texts import sanitized_text

# Split units: a word with its leading whitespace (or the text's trailing whitespace), a line, or a code point.
WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
CHARACTER_PATTERN = r"(?s:.)"

PLAIN_FORMAT = "plain"

# Order of the prefix (0), middle (1) and suffix (2) in each format.
FIM_FORMATS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True)
class FimConfig:
    """Configuration for the FIM transformation.

    ``percent`` of the documents are transformed, and ``suffix_first_percent`` of those use the suffix-first format.
    ``unit`` is a Java regex without capturing groups whose consecutive matches must cover any text. ``sentinels`` are
    the tokens that precede the prefix, middle and suffix.
    """

    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42
    unit: str = WORD_PATTERN
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not all(
            0 <= percent <= 100 for percent in (self.percent, self.suffix_first_percent)
        ):
            raise ValueError("percentages must lie between 0 and 100")
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )
        if has_overlap or any(
            left in right for left, right in permutations(self.sentinels, 2)
        ):
            raise ValueError(
                "sentinels that can overlap would make an example ambiguous"
            )


def _seeded_hashes(seed: int) -> Column:
    """Return four unsigned 32-bit hashes determined only by the seed and ``doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.array(
        *(
            F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(4)
        )
    )


def _choose_format(text: Column, hashes: Column, config: FimConfig) -> Column:
    is_plain = (text == "") | (hashes[2] % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    return (
        F.when(is_plain, PLAIN_FORMAT)
        .when(hashes[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )


def _select_by_format(fim_format: Column, cols_by_format: dict[str, Column]) -> Column:
    """Select the column that matches each row's format, or null for plain rows."""
    return F.coalesce(
        *(F.when(fim_format == name, column) for name, column in cols_by_format.items())
    )


def _apply_fim_format(
    text: Column, fim_format: Column, split_points: list[Column], config: FimConfig
) -> Column:
    middle_start = F.least(*split_points)
    middle_end = F.greatest(*split_points)
    pattern_template = r"\A((?:%1$s){%2$s}+)((?:%1$s){%3$s}+)((?s:.*+))"
    pattern = F.format_string(
        pattern_template, F.lit(config.unit), middle_start, middle_end - middle_start
    )
    escaped_sentinels = [
        sentinel.replace("\\", "\\\\").replace("$", "\\$")
        for sentinel in config.sentinels
    ]
    replacements = {
        name: F.lit("".join(f"{escaped_sentinels[part]}${part + 1}" for part in order))
        for name, order in FIM_FORMATS.items()
    }
    return F.when(fim_format == PLAIN_FORMAT, text).otherwise(
        F.regexp_replace(text, pattern, _select_by_format(fim_format, replacements))
    )


def extract_fim_parts(
    output: Column, fim_format: Column, config: FimConfig = FimConfig()
) -> list[Column]:
    """Extract the prefix, middle and suffix from an example. All three are null for plain examples."""

    def extract_part(order: tuple[int, ...], part: int) -> Column:
        rest = F.substring_index(output, config.sentinels[part], -1)
        return (
            rest
            if part == order[-1]
            else F.substring_index(
                rest, config.sentinels[order[order.index(part) + 1]], 1
            )
        )

    return [
        _select_by_format(
            fim_format,
            {name: extract_part(order, part) for name, order in FIM_FORMATS.items()},
        )
        for part in range(3)
    ]


def restore_text(
    output: Column, fim_format: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from an example."""
    return F.when(fim_format == PLAIN_FORMAT, output).otherwise(
        F.concat(*extract_fim_parts(output, fim_format, config))
    )


def fill_in_middle(docs_df: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Add the FIM example as ``output``, along with ``form``, ``units``, ``prefix_chars`` and ``middle_chars``.

    Texts that are null, empty or contain a sentinel stay plain. Null texts produce an empty output, and part lengths
    are null for plain examples. Long texts are not truncated. Split points may coincide or fall at either end, which
    produces empty parts. Rows with the same id, including null, get the same hashes, so duplicate rows produce
    duplicate examples. Input columns are preserved unless a new column has the same name. Empty input produces
    empty output.
    """
    text, hashes, fim_format, num_units = map(F.col, ("text", "draws", "form", "units"))
    split_points = [hashes[i] % (num_units + 1) for i in range(2)]
    prefix, middle, _ = extract_fim_parts(F.col("output"), fim_format, config)
    examples_df = (
        docs_df.select(
            pack_row(),
            sanitized_text().alias("text"),
            _seeded_hashes(config.seed).alias("draws"),
        )
        .withColumns(
            {
                "units": F.regexp_count(text, F.lit(config.unit)).cast("long"),
                "form": _choose_format(text, hashes, config),
            }
        )
        .withColumn("output", _apply_fim_format(text, fim_format, split_points, config))
        .withColumns(
            {
                "prefix_chars": F.length(prefix).cast("long"),
                "middle_chars": F.length(middle).cast("long"),
            }
        )
    )
    return unpack_row_with_results(
        examples_df, "units", "form", "prefix_chars", "middle_chars", "output"
    )

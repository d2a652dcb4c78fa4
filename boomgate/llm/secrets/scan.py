"""Detect secrets using three fixed patterns, plus randomness tests that flag long tokens resembling generated keys.

A token is treated as benign when the tests reject the hypothesis that it is random. The significance threshold is set
by the Benjamini-Hochberg procedure over the whole corpus, separately for each encoding and length band, because both
test power and the proportion of real keys vary with length. In every band, the expected proportion of real keys among
benign tokens is therefore at most the chosen false discovery rate. Detection is a scan; fitting the cutoffs shuffles
only the distinct candidate tokens and a small histogram.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boomgate.llm.secrets.randomness import encoding_of, let, randomness_p, total

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.02

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}+"
_HEX_PATTERN = "[0-9a-f]{24,}+"
_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# P-values are rounded up to a logarithmic grid, so their histogram has a bounded size. Rounding up keeps them valid.
STEPS_PER_DECADE = 40
_MIN_P_VALUE = 1e-12


def _exclusive_prefix_sums(lengths: Column) -> Column:
    """Return the exclusive prefix sums of an array. Summing in blocks avoids quadratic time on long arrays."""
    block_size = F.ceil(F.sqrt(F.size(lengths))).cast("int")

    def prefix_sum_at(block_sums: Column, index: Column) -> Column:
        block = (index / block_size).cast("int")
        return total(F.slice(block_sums, 1, block)) + total(
            F.slice(lengths, block * block_size + 1, index % block_size)
        )

    return let(
        F.transform(
            F.sequence(F.lit(0), block_size - 1),
            lambda block: total(F.slice(lengths, block * block_size + 1, block_size)),
        ),
        lambda block_sums: F.transform(
            lengths, lambda _, index: prefix_sum_at(block_sums, index).cast("long")
        ),
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches, optionally filtered by ``predicate``.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "order": F.lit(KINDS.index(kind)),
            "kind": F.lit(kind),
            "end": end,
        }
        span = F.struct(*[column.alias(name) for name, column in fields.items()])
        return F.when(predicate(match), span) if predicate else span

    def locate_matches(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(F.concat_ws("", gap, match)),
        )
        ends = F.slice(let(lengths, _exclusive_prefix_sums), 2, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, build_span))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def score_token(token: Column) -> Column:
    """Return a struct of the token's ``band`` and ``evidence``, or null if no encoding is detected.

    ``evidence`` is the negative log p-value in grid steps, so higher values indicate a less random token.
    """

    def compute_score(encoding: Column) -> Column:
        p_value = F.greatest(
            randomness_p(token, encoding["alphabet"]), F.lit(_MIN_P_VALUE)
        )
        band = F.concat_ws("/", encoding["name"], F.floor(2 * F.log2(F.length(token))))
        evidence = F.floor(-STEPS_PER_DECADE * F.log10(p_value))
        return F.when(
            encoding.isNotNull(),
            F.struct(band.alias("band"), evidence.alias("evidence")),
        )

    return let(encoding_of(token), compute_score)


def _text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def fit_cutoffs(
    docs: DataFrame, *, rate: float = FALSE_DISCOVERY_RATE, text: str = "text"
) -> dict[str, int]:
    """Return each band's minimum evidence for treating a token as benign. Bands with no discoveries are omitted.

    Each distinct token is one hypothesis, so a key or placeholder counts once however often it is duplicated.
    """
    tokens = docs.select(
        F.explode(
            F.regexp_extract_all(_text_or_empty(text), F.lit(_TOKEN_PATTERN), 0)
        ).alias("token")
    )
    tokens = tokens.filter(encoding_of(F.col("token")).isNotNull()).distinct()
    histogram = (
        tokens.select(F.inline(F.array(score_token(F.col("token")))))
        .groupBy("band", "evidence")
        .count()
    )
    band_window = Window.partitionBy("band")
    cumulative_share = F.sum("count").over(
        band_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(band_window)
    is_significant = F.pow(10.0, -F.col("evidence") / STEPS_PER_DECADE) <= rate * F.col(
        "share"
    )
    return dict(
        histogram.withColumn("share", cumulative_share)
        .filter(is_significant)
        .groupBy("band")
        .agg(F.min("evidence"))
        .collect()
    )


def with_secrets(
    docs: DataFrame, cutoffs: Mapping[str, int] | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of structs of ``kind``, ``start`` and ``end``, sorted by ``start``.

    Offsets are zero-based and measured in code points, and ``end`` is exclusive. The kinds are:

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters;
    - ``access``: ``AKIA`` followed by sixteen or more uppercase letters and digits;
    - ``hex``: 24 or more lowercase hexadecimal digits;
    - ``random``: any other token of 20 or more characters that has a known encoding and isn't classified as benign.

    Spans of different kinds may overlap. Null texts have no spans. By default, ``cutoffs`` are computed by running
    ``fit_cutoffs`` on ``docs``.
    """
    cutoffs = fit_cutoffs(docs, text=text) if cutoffs is None else cutoffs
    cutoff_map = F.create_map(
        *[F.lit(part) for cutoff in cutoffs.items() for part in cutoff]
    ).cast("map<string, long>")

    def looks_random(token: Column) -> Column:
        def is_below_cutoff(score: Column) -> Column:
            return F.coalesce(
                score["evidence"] < F.try_element_at(cutoff_map, score["band"]),
                score.isNotNull(),
            )

        return ~token.rlike(f"^(?:{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN})$") & let(
            score_token(token), is_below_cutoff
        )

    def has_min_value_length(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    spans = F.concat(
        _find_match_spans(
            _text_or_empty(text), "assign", _ASSIGNMENT_PATTERN, has_min_value_length
        ),
        _find_match_spans(_text_or_empty(text), "access", _ACCESS_KEY_PATTERN),
        _find_match_spans(_text_or_empty(text), "hex", _HEX_PATTERN),
        _find_match_spans(_text_or_empty(text), "random", _TOKEN_PATTERN, looks_random),
    )
    fields = ("kind", "start", "end")
    secrets = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(*[span[name].alias(name) for name in fields]),
    )
    return docs.withColumn("secrets", secrets)

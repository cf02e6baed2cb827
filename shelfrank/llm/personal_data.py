"""Personal data (PII) detection and masking by pattern bootstrapping, using only built-in Spark functions.

Strict rules find seeds: email addresses, IP addresses, card numbers and phone numbers. The surrounding words form
context patterns. Confidence is propagated over the bipartite graph of patterns and values, as in Snowball
(Agichtein and Gravano, 2000). Trusted patterns then detect identifiers that the seed rules do not cover.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    KEY,
    join_by_key,
    keeps_only_result,
    select_keyed_rows,
    select_keyed_texts,
    split_by_bloom_filter,
)
from shelfrank.operators.joins import skew_join
from shelfrank.staging import RollingStage, stage

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear in time
# and prevent stack overflows on long inputs.
SEED_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED = "identifier"

# Candidate identifiers: colon-separated hex groups, seven or more grouped digits, or a token containing a
# digit, an at sign or an underscore.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9._%+@-])(?:"
    r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,15}+"
    r"|[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}+(?![A-Za-z0-9_@])"
    r"|(?=[A-Za-z.%+-]*+[0-9@_])[A-Za-z0-9]++(?:[._%+@-]++[A-Za-z0-9]++)*+)"
)
_MIN_CANDIDATE_LENGTH = 6
_RULES = SEED_RULES | {DISCOVERED: _CANDIDATE_PATTERN}
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence is the summed confidence of its distinct values divided by (value count + ``doubt``),
    where ``doubt`` is a smoothing term. A pattern is trusted if it reaches ``min_confidence`` and at least
    ``min_support`` of its values already have a score.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    min_support: int = 3
    doubt: float = 1.0


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``confidence``) for each input row.

    Offsets are zero-based code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``SEED_RULES`` order. Seeds have confidence 1 and may overlap seeds of other kinds; discovered spans never overlap.
    Discovered spans are at least six characters long, and candidate tokens have no maximum length.
    Null and empty texts have no spans. Duplicate rows get identical results and do not increase pattern support.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_spans = join_by_key(
        select_keyed_texts(docs).select(KEY), _detect_spans(docs, bootstrap), "left"
    )
    return doc_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, are unchanged.
    """
    masked_text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _mask_spans(F.col("row.text"), F.col("spans"))
    )
    spans = _detect_spans(docs, bootstrap, merge_overlaps=True)
    candidate_rows, clean_rows = split_by_bloom_filter(select_keyed_rows(docs), spans)
    masked_rows = join_by_key(candidate_rows, spans, "left").select(
        F.col("row").withField("text", masked_text)
    )
    return clean_rows.select("row").union(masked_rows).select("row.*")


def score_values(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Compute the ``confidence`` of each ``value`` that is a ``seed`` or occurs in a trusted ``pattern``.

    Scores are combined by noisy-OR: a value is a false positive only if all its trusted patterns are wrong. Both
    steps use partial aggregation before the shuffle, so a hot pattern or value is never collected in one task.
    """
    edges = stage(edges.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    seeds = edges.filter("seed").select("value", F.lit(1.0).alias("confidence"))
    state = RollingStage(edges.sparkSession)
    value_scores = state.advance(seeds.distinct())
    for _ in range(bootstrap.iterations):
        patterns = (
            skew_join(edges, value_scores, "value", "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                F.round(
                    F.sum("confidence") / (F.count("*") + bootstrap.doubt), 6
                ).alias("confidence"),
            )
        )
        is_trusted = (F.col("support") >= bootstrap.min_support) & (
            F.col("confidence") >= bootstrap.min_confidence
        )
        evidence = (
            skew_join(edges, patterns.filter(is_trusted), "pattern")
            .select("value", "confidence")
            .union(seeds)
        )
        noisy_or = F.round(1 - F.product(1 - F.col("confidence")), 6)
        value_scores = state.advance(
            evidence.groupBy("value").agg(noisy_or.alias("confidence"))
        )
    return value_scores


@keeps_only_result
def _detect_spans(
    docs: DataFrame, bootstrap: BootstrapConfig, merge_overlaps: bool = False
) -> DataFrame:
    mentions = stage(_extract_mentions(select_keyed_texts(docs)))
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value", "seed")
    scored = skew_join(
        mentions.drop("patterns"), score_values(edges, bootstrap), "value", "left"
    )
    spans = scored.withColumn(
        "confidence", F.when(F.col("seed"), 1.0).otherwise(F.col("confidence"))
    )
    spans = spans.filter(F.col("confidence").isNotNull())
    if merge_overlaps:
        spans = _merge_overlaps(spans)
    span = F.struct(
        F.lit(list(_RULES))[F.col("rule")].alias("kind"), "start", "end", "confidence"
    ).alias("span")
    return spans.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", span)))["span"].alias(
            "spans"
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract all seeds and any candidates that do not overlap a seed, with their offsets and context patterns.

    Each ``value`` is replaced by a 128-bit hash so that long values do not increase the size of the graph.
    """
    matches = (
        _find_rule_matches(texts)
        .filter(_is_valid())
        .withColumn("seed", F.col("rule") < len(SEED_RULES))
    )
    window = Window.partitionBy(*KEY)
    previous_seed_end = F.max(F.when(F.col("seed"), F.col("end"))).over(
        window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("seed"), F.col("start"))).over(
        window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (previous_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    matches = matches.withColumn("overlaps", overlaps_seed).filter(
        F.col("seed") | ~F.col("overlaps")
    )
    value_hash = F.unhex(F.left(F.sha2("value", 256), F.lit(32))).alias("value")
    return matches.select(
        *KEY,
        "rule",
        "seed",
        "start",
        "end",
        value_hash,
        _context_patterns().alias("patterns"),
    )


def _find_rule_matches(texts: DataFrame) -> DataFrame:
    """Find all matches for each rule, deriving offsets from a running sum of match and gap lengths."""

    def extract_parts(pattern: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(pattern), 0)
        gaps = F.split("text", pattern)
        return F.when(
            F.col("text").rlike(pattern),
            F.arrays_zip(values.alias("value"), gaps.alias("gap")),
        )

    parts_by_rule = F.posexplode(F.array(*map(extract_parts, _RULES.values()))).alias(
        "rule", "parts"
    )
    parts = texts.filter(F.col("text").rlike("[0-9@_]")).select(*KEY, parts_by_rule)
    parts = parts.select(
        *KEY, "rule", F.posexplode("parts").alias("number", "part")
    ).select(
        *KEY,
        "rule",
        "number",
        "part.value",
        (F.length("part.gap") + F.length("part.value")).alias("step"),
        F.right("part.gap", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left("part.gap", F.lit(_CONTEXT_CHARACTERS)).alias("opening"),
    )
    window = Window.partitionBy(*KEY, "rule").orderBy("number")
    with_offsets = (
        parts.repartition(*KEY)
        .distinct()
        .withColumns(
            {"end": F.sum("step").over(window), "after": F.lead("opening").over(window)}
        )
    )
    return with_offsets.filter(F.col("value").isNotNull()).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _is_valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        "card": F.when(F.length(digits).between(12, 19), _passes_luhn(digits)),
        "phone": F.length(digits).between(9, 15),
        DISCOVERED: F.length("value") >= _MIN_CANDIDATE_LENGTH,
    }
    return F.coalesce(
        *(
            F.when(F.col("rule") == rule_index, checks[kind])
            for rule_index, kind in enumerate(_RULES)
        )
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), "").cast("array<int>"), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _context_patterns() -> Column:
    """Build context patterns from the previous word, the previous two, one word on each side, and the next two."""
    words_before, words_after = (
        F.regexp_extract_all(
            F.regexp_replace(F.lower(side), "[0-9]+", "0"), F.lit(r"\S+"), 0
        )
        for side in ("before", "after")
    )
    second_left, left = (
        F.try_element_at(words_before, F.lit(index)) for index in (-2, -1)
    )
    right, second_right = (
        F.try_element_at(words_after, F.lit(index)) for index in (1, 2)
    )
    space, slot = F.lit(" "), F.lit("\t")
    patterns = (
        (left, slot),
        (second_left, space, left, slot),
        (left, slot, right),
        (slot, right, space, second_right),
    )
    return F.array_compact(F.array(*(F.concat(*pattern) for pattern in patterns)))


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY).orderBy("start", "rule")
    is_new_group = F.col("start") >= F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_ids = spans.withColumn("opens", is_new_group).withColumn(
        "stretch", F.count_if("opens").over(window)
    )
    merged = with_group_ids.groupBy(*KEY, "stretch").agg(
        F.min(F.struct("start", "rule", "confidence")).alias("first"),
        F.max("end").alias("end"),
    )
    return merged.select(*KEY, "first.*", "end")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slicing fixed-width UTF-32 avoids a scan per span, keeping the time linear."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the original text.
        segment = F.substring(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

    def build_masked_text(utf32: Column) -> Column:
        def mask_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.concat(
                decode_slice(utf32, previous_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        suffix = decode_slice(
            utf32, F.element_at(spans, -1)["end"], F.length(utf32) / 4
        )
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    return F.transform(
        F.array(F.encode(F.make_valid_utf8(text), "UTF-32")), build_masked_text
    )[0]

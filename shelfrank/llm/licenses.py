"""License detection by k-gram matching and diagonal voting, using only built-in Spark functions.

Each word k-gram in a document is joined to its positions in the templates. All hits from an exact copy of a template
fall on one diagonal (document position minus template position). Inserting or deleting a word shifts later hits to
a neighbouring diagonal, so nearby diagonals are merged into bands before being aligned with the template.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    KEY,
    join_by_key,
    keeps_only_result,
    select_keyed_texts,
)
from shelfrank.llm.license_templates import TEMPLATES, Template
from shelfrank.staging import stage

# Caps the size of the broadcast templates, at several times the combined length of all common licenses.
MAX_TEMPLATE_CHARACTERS = 5_000_000

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# State per chain of hits: total edits if the chain ends here, edits so far, start position, and last hit.
_CHAINS = "array<struct<total: int, edits: int, first_word: int, place: int, template_place: int>>"


@keeps_only_result
def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` (sorted by position and template) for each input row.

    Each match has zero-based ``first_word`` and ``last_word`` positions, a ``template`` index, a ``label``, and a
    ``similarity`` of 1 - word edits / template words. Diagonals up to ``max_shift`` apart are merged.
    Exact copies are reported separately, even if they overlap. Matching ignores ASCII case and punctuation.
    Null and empty texts have no words or matches, duplicate rows get identical results, and other columns are
    ignored. Long texts are not truncated, and empty input returns no rows.

    Only hits are shuffled, partitioned by document, so a very common license does not become a hot key.
    """
    template_df = _build_template_table(docs.sparkSession, templates, k)
    template_ngrams = _explode_ngrams(template_df, k).filter(
        F.col("place") + k <= F.col("n_words")
    )
    template_ngrams = template_ngrams.select(
        "hash", "template", F.col("place").alias("template_place")
    )
    doc_ngrams = _explode_ngrams(
        select_keyed_texts(docs).select(*KEY, _words().alias("words")), k
    )

    # The n-gram at the last word is too short to match. Keep it so the same scan also provides the word count.
    is_last = F.col("place").isNull() | (F.col("place") == F.col("n_words") - 1)
    is_hit = F.col("template").isNotNull()
    scanned = stage(
        doc_ngrams.join(F.broadcast(template_ngrams), "hash", "left")
        .filter(is_hit | is_last)
        .drop("hash")
    )

    bands = _merge_diagonals(
        _group_hits_by_diagonal(scanned.filter(is_hit), template_df, k), max_shift
    )
    matches = _verify_candidates(bands.join(F.broadcast(template_df), "template"), k)
    matches_by_doc = matches.groupBy(KEY).agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    word_counts = scanned.filter(is_last).select(*KEY, "n_words")
    return join_by_key(word_counts, matches_by_doc, "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _words() -> Column:
    return F.array_remove(
        F.split(F.translate("text", ascii_uppercase, ascii_lowercase), _SEPARATORS), ""
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_CHARACTERS} characters together"
        )
    fields = [
        F.lit(list(values)).alias(name)
        for name, values in zip(Template._fields, zip(*templates))
    ]
    table = spark.range(1, numPartitions=1).select(
        F.posexplode(F.arrays_zip(*fields)).alias("template", "fields")
    )
    table = (
        table.select("template", "fields.*").withColumn("words", _words()).drop("text")
    )
    if k < 2 or not table.filter(F.size("words") < k).isEmpty():
        raise ValueError(
            "k must be at least 2, and every template must have at least k words"
        )
    return table


def _explode_ngrams(texts: DataFrame, k: int) -> DataFrame:
    """Return one row per word, with the k-word ``gram`` starting there. Texts with no words keep a single row."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(k)
    ]
    other_cols = [name for name in texts.columns if name != "words"]
    ngrams = texts.select(
        *other_cols,
        F.size("words").cast("long").alias("n_words"),
        F.arrays_zip(*shifted).alias("runs"),
    )
    ngrams = ngrams.select(
        *other_cols, "n_words", F.posexplode_outer("runs").alias("place", "run")
    )
    word_cols = [F.col("run")[f"word_{offset}"] for offset in range(k)]
    return ngrams.withColumns(
        {"hash": F.xxhash64(*word_cols), "gram": F.concat_ws(" ", *word_cols)}
    ).drop("run")


def _group_hits_by_diagonal(
    hits: DataFrame, template_df: DataFrame, k: int
) -> DataFrame:
    """Collect ``hits`` per diagonal, flagging it as ``complete`` if it matches every k-gram in the template."""
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    distinct_hits = F.collect_set(F.struct("place", "template_place", "gram")).alias(
        "hits"
    )
    ngram_counts = template_df.select(
        "template", (F.size("words") - k + 1).alias("runs")
    )
    diagonals = (
        hits.repartition(*KEY).groupBy(*KEY, "template", diagonal).agg(distinct_hits)
    )
    return diagonals.join(F.broadcast(ngram_counts), "template").withColumn(
        "complete", F.size("hits") == F.col("runs")
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge hits on nearby diagonals into bands. Complete diagonals already match in full and stay separate."""
    window = Window.partitionBy(*KEY, "template", "complete").orderBy("diagonal")
    is_new_band = F.col("complete") | (
        F.col("diagonal") - F.lag("diagonal").over(window) > max_shift
    )
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return banded.groupBy(*KEY, "template", "complete", "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verify_candidates(bands: DataFrame, k: int) -> DataFrame:
    """Align bands that have enough hits with their templates, keeping each ``match`` that meets ``min_similarity``."""
    template_length = F.size("words")

    def matches_template(hit: Column) -> Column:
        return hit["gram"] == F.concat_ws(
            " ",
            *(F.get("words", hit["template_place"] + offset) for offset in range(k)),
        )

    aligned = (
        bands.filter(
            k * F.size("hits") >= F.round(F.col("min_similarity") * template_length, 6)
        )
        .withColumn("hits", F.filter("hits", matches_template))
        .withColumn("chain", _min_edit_chain(F.col("hits"), template_length, k))
    )
    match = F.struct(
        F.col("chain.first_word").cast("long").alias("first_word"),
        (F.col("chain.place") + k - 1).cast("long").alias("last_word"),
        "template",
        "label",
        F.round(1 - F.col("chain.total") / template_length, 6).alias("similarity"),
    )
    return aligned.withColumn("match", match).filter(
        F.col("match.similarity") >= F.col("min_similarity")
    )


def _min_edit_chain(hits: Column, template_length: Column, k: int) -> Column:
    """Return the chain of hits with the fewest edits whose positions increase in both the text and the template.

    Each hit starts a new chain or extends the best earlier one, so a spurious hit cannot force a bad alignment. Only
    the best chain so far and the latest chain on each nearby diagonal are retained, so long bands take linear time.
    """

    def build_chain(edits: Column, first_word: Column, hit: Column) -> Column:
        positions = [hit[name].alias(name) for name in ("place", "template_place")]
        total_edits = edits + template_length - k - hit["template_place"]
        return F.struct(
            total_edits.alias("total"),
            edits.alias("edits"),
            first_word.alias("first_word"),
            *positions,
        )

    def update_chains(chains: Column, hit: Column) -> Column:
        def get_deltas(chain: Column) -> list[Column]:
            return [hit[name] - chain[name] for name in ("place", "template_place")]

        def extend_chain(chain: Column) -> Column:
            edits = (
                chain["edits"]
                + F.greatest(*get_deltas(chain))
                - F.least(*get_deltas(chain), F.lit(k))
            )
            return F.when(
                F.least(*get_deltas(chain)) > 0,
                build_chain(edits, chain["first_word"], hit),
            )

        def should_retain(chain: Column, rank: Column) -> Column:
            text_delta, template_delta = get_deltas(chain)
            return (rank == 0) | (
                (text_delta != template_delta) & (text_delta <= template_length)
            )

        new_chain = build_chain(hit["template_place"], hit["place"], hit)
        best_chain = F.least(new_chain, F.array_min(F.transform(chains, extend_chain)))
        return F.concat(
            F.filter(F.sort_array(chains), should_retain), F.array(best_chain)
        )

    return F.aggregate(
        hits, F.array().cast(_CHAINS), update_chains, lambda chains: F.array_min(chains)
    )

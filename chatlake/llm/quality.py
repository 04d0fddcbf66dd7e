"""Quality rules: text statistics, and how far a document is from its language's usual profile.

Each document gets a histogram of character classes (small letters, capitals, other letters,
digits, punctuation, symbols, white space) and one of common function words. Both are
compared with the profile of the document's language by the Jensen-Shannon distance (base 2,
0 for equal distributions, 1 for disjoint ones). The profiles are the pooled histograms of all
documents of a language, so they follow the corpus; they hold about a hundred numbers per
language and are passed to the second scan as literals. A language whose pooled characters look like
no written prose has only litter in this corpus; its documents are compared with prose instead. Short texts have unreliable
histograms, so each comparison applies from a minimum length on.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import log2, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.text import SPACES, spaced
from chatlake.session import new_output_dir, shared_dir

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for on are as with they at be this have from or had by not you which but "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les en un du une que est pour qui dans par plus pas au sur "
    "el y los del se las por para con no su al lo como más").split()

# Character classes that are rare enough in prose to be counted match by match. White space and
# characters beyond ASCII are counted by length; small letters are what is left.
CHAR_CLASSES = {"capital": "[A-Z]", "digit": "[0-9]", "punctuation": r"""[.,;:!?'"()\-]""",
                "symbol": r"[#$%&*+/<=>@\[\]\\^_`{|}~]"}

# Typical shares of the character classes in prose: plain Latin letters, Latin with many accented
# letters, other scripts with spaces between words, and scripts without them.
PROSE = (
    {"small": 0.76, "space": 0.165, "punctuation": 0.03, "capital": 0.03, "digit": 0.01, "beyond_ascii": 0.004, "symbol": 0.001},
    {"small": 0.56, "space": 0.18, "beyond_ascii": 0.2, "punctuation": 0.03, "capital": 0.02, "digit": 0.009, "symbol": 0.001},
    {"beyond_ascii": 0.79, "space": 0.16, "punctuation": 0.03, "digit": 0.01, "small": 0.006, "capital": 0.003, "symbol": 0.001},
    {"beyond_ascii": 0.94, "digit": 0.02, "space": 0.01, "punctuation": 0.01, "small": 0.01, "capital": 0.009, "symbol": 0.001},
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """When a document is rejected.

    ``max_char_distance`` and ``max_word_distance`` are Jensen-Shannon distances to the
    language's profile; they apply to documents of at least ``min_chars`` characters and
    ``min_words`` words. ``min_length`` and ``max_repeat_percent`` are the basic rules: fewer
    words, or a larger share of words inside repeated five-word windows, fail at once.
    """

    min_length: int = 10
    max_repeat_percent: int = 20
    min_chars: int = 200
    min_words: int = 50
    max_char_distance: float = 0.32
    max_word_distance: float = 0.45


def _histograms(docs: DataFrame) -> DataFrame:
    """Add ``_chars`` and ``_common``: arrays of (key, n) for character classes and common words."""
    out = docs.withColumn("_text", F.coalesce(F.col("text"), F.lit(""))).withColumn("_spaced", spaced(F.col("text")))
    out = out.withColumn("_words", F.array_remove(F.split("_spaced", " "), "")) \
        .withColumn("_n_chars", F.length("_text").cast("long")) \
        .withColumn("_word_chars", F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long"))
    sizes = {"space": F.col("_n_chars") - F.col("_word_chars"),
             "beyond_ascii": F.length(F.regexp_replace("_text", F.lit(r"[\x00-\x7F]+"), F.lit(""))),
             **{name: F.regexp_count("_text", F.lit(pattern)) for name, pattern in CHAR_CLASSES.items()}}
    for name, n in sizes.items():
        out = out.withColumn(f"_n_{name}", n.cast("long"))
    rest = F.greatest(F.lit(0), F.col("_n_chars") - sum(F.col(f"_n_{name}") for name in sizes)).cast("long")
    chars = F.array(*[F.struct(F.lit(name).alias("key"), n.alias("n"))
                      for name, n in [*[(k, F.col(f"_n_{k}")) for k in sizes], ("small", rest)]])
    out = out.withColumn("_chars", F.filter(chars, lambda e: e["n"] > 0)) \
        .withColumn("_hits", F.filter("_words", lambda w: w.isin(COMMON_WORDS)))
    # array_remove leaves the other words, so the difference in size is the word's count
    counts = F.transform(F.array_distinct("_hits"), lambda w: F.struct(
        w.alias("key"), (F.size("_hits") - F.size(F.array_remove("_hits", w))).cast("long").alias("n")))
    other = F.struct(F.lit("").alias("key"), (F.size("_words") - F.size("_hits")).cast("long").alias("n"))
    return out.withColumn("_common", F.filter(F.concat(counts, F.array(other)), lambda e: e["n"] > 0))


def histogram_distance(p: Mapping[str, float], q: Mapping[str, float]) -> float:
    """Jensen-Shannon distance (base 2) of two distributions."""
    def half(a: Mapping[str, float], b: Mapping[str, float]) -> float:
        return sum(x * log2(2 * x / (x + b.get(k, 0.0))) for k, x in a.items() if x > 0)

    return sqrt(max(0.0, (half(p, q) + half(q, p)) / 2))


def language_profiles(features: DataFrame, max_distance: float = QualityLimits.max_char_distance) -> dict[str, dict[str, dict[str, float]]]:
    """Pooled histograms per language: ``{lang: {"_chars": {key: share}, "_common": {key: share}}}``.

    ``features`` comes from ``text_features``; all its rows with a language count. The result
    has one number per language and histogram key (about 80), whatever the size of the corpus. Where
    the characters are further than ``max_distance`` from all of ``PROSE``, the nearest of them stands in.
    """
    parts = [features.where(F.col("lang").isNotNull()).select("lang", F.lit(kind).alias("kind"), F.explode(kind).alias("e"))
             for kind in ("_chars", "_common")]
    rows = parts[0].unionByName(parts[1]).groupBy("lang", "kind", "e.key").agg(F.sum("e.n").alias("n"))
    profiles: dict[str, dict[str, dict[str, float]]] = {}
    for r in rows.collect():
        profiles.setdefault(r.lang, {"_chars": {}, "_common": {}})[r.kind][r.key] = float(r.n)
    for parts in profiles.values():
        for hist in parts.values():
            total = sum(hist.values())
            hist.update({k: n / total for k, n in hist.items()})
    for parts in profiles.values():
        near = min(PROSE, key=lambda prose: histogram_distance(parts["_chars"], prose))
        if parts["_chars"] and histogram_distance(parts["_chars"], near) > max_distance:
            parts["_chars"] = dict(near)
    return profiles


def _distance(hist: str, total: Column, shares: Column) -> Column:
    """Jensen-Shannon distance of the histogram column to the profile ``shares``, a map.

    Keys that the document lacks contribute half their share of the profile, so only the
    document's own keys are visited.
    """
    def term(acc: Column, e: Column) -> Column:
        p = e["n"] / total
        q = F.coalesce(F.try_element_at(shares, e["key"]), F.lit(0.0))
        own = p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
        return acc + own - q

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(hist, F.lit(1.0), term) / 2))


def _nearest(hist: str, total: Column, profiles: Mapping[str, dict[str, dict[str, float]]]) -> Column:
    """Distance to the profile of the row's language; without one, to the nearest profile."""
    maps = {lang: F.create_map(*[F.lit(x) for kv in sorted(parts[hist].items()) for x in kv])
            for lang, parts in sorted(profiles.items()) if parts[hist]}
    if not maps:
        return F.lit(None).cast("double")
    own = F.coalesce(*[F.when(F.col("lang") == lang, m) for lang, m in maps.items()])
    known = F.coalesce(F.col("lang").isin(list(maps)), F.lit(False))
    return F.when(known, _distance(hist, total, own)).otherwise(
        F.array_min(F.transform(F.array(*maps.values()), lambda m: _distance(hist, total, m))))


def _repeated_words(out: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Sorted by (hash, position), repeated windows are
    neighbours; the words they cover are the union of their position ranges. Texts without
    a repeated window skip the sort.
    """
    k = REPEAT_WINDOW
    out = out.withColumn("_h1", F.transform("_words", lambda w: F.xxhash64(w)))
    # hashes of two, four and five words in a row, each from two shorter runs; a run of k words starts
    # at all but the last k - 1 words
    for name, first, then, skip, run in (("_h2", "_h1", "_h1", 1, 2), ("_h4", "_h2", "_h2", 2, 4),
                                         ("_windows", "_h4", "_h1", 4, k)):
        starts = F.greatest(F.size("_words") - (run - 1), F.lit(0))
        out = out.withColumn(name, F.zip_with(F.slice(first, 1, starts), F.slice(then, 1 + skip, starts),
                                              lambda x, y: F.xxhash64(x, y)))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", lambda e, i: (
        F.coalesce(F.get("_sorted", i - 1)["h"] == e["h"], F.lit(False))
        | F.coalesce(F.get("_sorted", i + 1)["h"] == e["h"], F.lit(False)))), lambda e: e["i"])))
    covered = F.transform("_at", lambda p, i: F.least(F.lit(k), F.coalesce(F.get("_at", i + 1) - p, F.lit(k))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long"))


FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_n_chars", "_chars", "_common")
VERDICTS = ("char_distance", "word_distance", "base_failed", "kept")


def text_features(docs: DataFrame) -> DataFrame:
    """Add to every row the text statistics that the quality rules need (from ``text``; ``lang`` is carried).

    ``n_words``, ``word_chars`` (code points inside words), ``n_symbols`` (characters
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, and the two histograms. A NULL text counts as empty. Input columns named
    like an added one, in any letter case, are replaced, and columns whose names start with an
    underscore are not kept.
    """
    new = {*FEATURES, *VERDICTS}
    carried = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new and not c.startswith("_")]
    out = _repeated_words(_histograms(docs.select(*carried)))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    out = out.withColumn("_lines", lines)
    return out.select(
        *carried, F.size("_words").cast("long").alias("n_words"), F.col("_word_chars").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "_n_chars", "_chars", "_common")


def judge_quality(features: DataFrame, profiles: Mapping[str, dict[str, dict[str, float]]],
                  limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Turn the rows of ``text_features`` into verdicts.

    Adds ``char_distance`` and ``word_distance`` (NULL below the minimum length or when there is
    no profile), ``base_failed`` and ``kept``. A row without a known language is compared with
    the nearest profile. Repeated rows get equal results, an empty table an empty one.
    """
    words_percent = 100 * F.col("n_repeat_words")
    out = features.withColumn(
        "char_distance", F.when(F.col("_n_chars") >= limits.min_chars, _nearest("_chars", F.col("_n_chars"), profiles))
    ).withColumn(
        "word_distance", F.when(F.col("n_words") >= limits.min_words, _nearest("_common", F.col("n_words"), profiles))
    ).withColumn("base_failed", (F.col("n_words") < limits.min_length)
                 | (words_percent > limits.max_repeat_percent * F.col("n_words")))
    near = (F.coalesce(F.col("char_distance") <= limits.max_char_distance, F.lit(True))
            & F.coalesce(F.col("word_distance") <= limits.max_word_distance, F.lit(True)))
    return out.withColumn("kept", ~F.col("base_failed") & near).drop("_n_chars", "_chars", "_common")


def assess_quality(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Add statistics and verdicts to every row of ``docs``, without its ``text``.

    The statistics are checkpointed, so the texts are read once, and filters on the verdicts
    stay simple for the optimizer, which would otherwise repeat every step of the statistics.
    """
    shared_dir(docs.sparkSession)
    features = text_features(docs).drop("text").checkpoint()
    return judge_quality(features, language_profiles(features, limits.max_char_distance), limits)


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, unchanged.

    Rows and their statistics are written once, so that no row has to be found again by a join. The
    profiles need only the statistics, which are columns of their own.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "quality_rules")
    text_features(docs.select("lang", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))) \
        .drop("text").write.parquet(out)
    features = spark.read.parquet(out)
    return judge_quality(features, language_profiles(features, limits.max_char_distance), limits).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return assess_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text"))

"""Rejecting poor texts by a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Frequent function words of these languages: English, German, French and Spanish.
LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORDS = """
a an and are as at be by for from have he in is it of on or that the they this to was were with you
als auf auch das dem den der des die ein eine für ich im in ist mit nicht sich sie und von war zu
au aux ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
como con de del el ella en es esta la las lo los no para por que se su un una y
""".split()

# Measure, least and greatest value that a good text has (None: no bound).
RULES = [
    ("n_words", 20, None),
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("expected_stop_word_share", 0.05, None),
    ("repeated_line_share", None, 0.5),
    ("repeated_neighbour_share", None, 0.3),
    ("repeated_word_share", None, 0.3),
]


def _repeated_words(table: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a window of eight that occurs twice or more."""
    def paired(hashes: str, apart: int) -> Column:
        """Hashes of each element with the one ``apart`` places on."""
        return F.zip_with(hashes, F.slice(hashes, apart + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    # Pairs of words, pairs of pairs, and pairs of those: windows of eight, the last seven cut off.
    found = (table.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
             .withColumn("two", paired("one", 1)).withColumn("four", paired("two", 2)).withColumn("eight", paired("four", 4))
             .withColumn("windows", F.slice("eight", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
             .withColumn("twice", F.size(F.array_distinct("windows")) < F.size("windows")))
    # Only texts with a repeated window pay for finding where it lies.
    placed = F.when(F.col("twice"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    neighbour = lambda i: F.get(F.col("placed"), i)["h"]
    repeated = F.filter("placed", lambda x, i: F.coalesce(x["h"] == neighbour(i - 1), F.lit(False))
                        | F.coalesce(x["h"] == neighbour(i + 1), F.lit(False)))
    covered = F.transform("starts", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1) - x, F.lit(WINDOW))))
    return (found.withColumn("placed", placed)
            .withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
            .drop("one", "two", "four", "eight", "windows", "twice", "placed", "starts"))


def passes(rules: list[tuple]) -> Column:
    """The rule table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for measure, least, most in rules:
        if least is not None:
            verdict &= F.col(measure) >= least
        if most is not None:
            verdict &= F.col(measure) <= most
    return verdict


def judged(docs: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """Each document as a struct ``row`` with its measures, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``.  Null counts as empty; an empty text fails.  Repeated rows are judged
    alike.  Few stop words speak against a text only if its ``lang`` (``en``, ``en-GB``) is one that
    the list covers; without ``lang`` the language is unknown.  The measures stand beside ``row``, so columns of any name may be in ``docs``.
    """
    table = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    table = (table.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    counted = _repeated_words(table.select(
        "row", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))
        .cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_same_neighbours")))
    words = F.greatest("n_words", F.lit(1))
    lang = F.col("row.lang") if "lang" in docs.columns else F.lit(None).cast("string")
    covered = F.regexp_extract(F.lower(lang), "^[a-z]+", 0).isin(LANGUAGES)
    return (counted.drop("words")
            .withColumn("mean_word_length", F.col("word_chars") / words)
            .withColumn("symbols_per_word", F.col("n_symbols") / words)
            .withColumn("stop_word_share", F.col("n_stop_words") / words)
            .withColumn("expected_stop_word_share", F.when(covered, F.col("stop_word_share")).otherwise(1.0))
            .withColumn("repeated_line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
            .withColumn("repeated_neighbour_share", F.col("n_same_neighbours") / words)
            .withColumn("repeated_word_share", F.col("n_repeat_words") / words)
            .withColumn("base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30))
            # The id makes the verdict one that the optimizer won't copy, with all measures, into filters.
            .withColumn("kept", ~F.col("base_failed") & passes(rules) & (F.monotonically_increasing_id() >= 0)))

"""Documents that hold benchmark questions, also with other numbers and names.

Texts are put in canonical form: numbers, units after numbers and names become
typed placeholders. Windows of this template are joined by hash. Where a
question and a document line up, the template must agree over enough words, and
the slots must be filled consistently: what stands for one number or name of the
question is the same wherever that number or name occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import let, row_key, written

#: Template words in a window; shorter questions are one window.
WINDOW = 6
#: Words that a question must share at least, or all of its words if it has fewer. They
#: count in runs of that many without a gap, of short questions in shorter runs.
LEAST = 8
#: Half of a question always suffices; of a long one so many words, and one more for every GROWTH words.
ENOUGH, GROWTH = 12, 20
#: Question windows that are broadcast, at most (about 30 bytes each).
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm|cm|m|km|inches|inch|feet|foot|ft|yards|miles|mg|g|kg|tons|pounds|lbs|ounces|ml|l|liters|litres|gallons|"
    "seconds|minutes|min|hours|hour|days|day|weeks|week|months|years|year|dollars|euros|cents|percent|degrees"
)


def _words(text: Column, values: bool) -> Column:
    """Canonical words. Slots are ``#n``, ``#u`` and ``#p`` for numbers, units and
    names, followed by their value if ``values``. A name is a capitalised word
    within a sentence."""
    keep = "$1" if values else ""
    text = F.regexp_replace(text, r"[.,](?<=\d.)(?=\d)", "")
    text = F.regexp_replace(text, r"(\p{Lu}(?<=[\p{Ll}\p{N},;] .)\p{Ll}+)", f"#p{keep}")
    text = F.regexp_replace(text, rf"(?<=\d)\s?((?i:{UNITS}))\b", f" #u{keep}")
    text = F.regexp_replace(text, r"(\d+)", f"#n{keep}")
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}#]+"), "")


def _windows(words: Column, length: Column) -> Column:
    """Position and hash of every window of ``length`` words."""
    last = F.size(words) - length
    at = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(i.alias("pos"), F.xxhash64(F.slice(words, i + 1, length)).alias("hash")),
    )
    return F.when((last >= 0) & (length > 0), at)


def _question_windows(text: Column) -> Column:
    """Windows of a question as it stands, and as it reads within a sentence, where
    its capitalised first word looks like a name."""

    def of(words: Column) -> Column:
        return _windows(words, F.least(F.size(words), F.lit(WINDOW)))

    within = _words(F.concat(F.lit("x "), F.ltrim(text)), False)
    return F.array_union(let(_words(text, False), of), let(F.slice(within, 2, F.greatest(F.size(within), F.lit(1))), of))


def _overlay() -> Column:
    """Pairs of canonical words where a question lies over a document, and whether
    they agree."""
    shift = F.col("shift")
    begin = F.greatest(shift, F.lit(0))
    document = F.slice("doc_words", begin + 1, F.size("item_words"))
    item = F.slice("item_words", begin - shift + 1, F.size("item_words"))
    both = F.filter(F.arrays_zip(item.alias("item"), document.alias("doc")), lambda p: p["item"].isNotNull() & p["doc"].isNotNull())

    def agree(p: Column) -> Column:
        return (_kind(p["item"]) == _kind(p["doc"])) | (F.concat(F.lit("#p"), p["item"]) == p["doc"])

    return F.transform(both, lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc"), agree(p).alias("same")))


def _passages() -> Column:
    """What may be a copy: all runs of agreeing pairs that are long enough, and each run by
    itself if it suffices, also without other names and numbers at its ends, as these
    may belong to what follows."""
    size = F.size("over")
    gaps = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.get("over", i)["same"])
    ends = F.concat(F.array(F.lit(-1)), gaps, F.array(size))
    runs = let(ends, lambda e: F.zip_with(e, F.slice(e, 2, F.size(e)), lambda a, b: F.slice("over", a + 2, F.greatest(b - a - 1, F.lit(0)))))
    enough = lambda least: F.filter(runs, lambda run: F.size(run) >= F.col(least))

    def trimmed(run: Column) -> Column:
        kept = F.filter(F.sequence(F.lit(0), F.size(run) - 1), lambda i: ~_changed(F.get(run, i)))
        return let(kept, lambda k: F.slice(run, F.array_min(k) + 1, F.array_max(k) - F.array_min(k) + 1))

    found = F.concat(F.array(F.flatten(enough("run"))), enough("needed"), F.transform(enough("needed"), trimmed))
    return F.array_distinct(F.array_compact(found))


def _changed(pair: Column) -> Column:
    return pair["item"].startswith("#") & (pair["item"] != pair["doc"])


def _kind(word: Column) -> Column:
    return F.when(word.startswith("#"), F.substring(word, 1, 2)).otherwise(word)


def find_questions(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``doc_id, item_id, n_words, n_matched, n_slots, n_changed`` of every
    question that a document holds, once per pair.

    A question is held when, in one alignment, enough of its words agree in runs
    without a gap and the slots among them, or in one run that is enough by itself, are
    filled consistently. Half of the words are enough, ``LEAST`` at least; of long
    questions ``ENOUGH`` and one more for every ``GROWTH`` words. Runs have ``LEAST``
    words, in questions of up to four times as many a quarter of the question. Of a
    question under ``LEAST`` words all must agree; if it is slots alone, with their values.
    ``n_changed`` counts the slots filled otherwise than in the
    question; it is 0 for a verbatim copy.

    NULL texts and texts without words hold nothing and are in nothing.
    Rows that share an id are one document, or one question, in several parts.
    """
    d = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    b = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    asked = written(
        b.select("item_id", F.size(_words(F.col("text"), False)).alias("size"), F.explode(_question_windows(F.col("text"))).alias("w")).select(
            "item_id", F.least("size", F.lit(WINDOW)).alias("length"), F.col("w.pos").alias("item_pos"), "w.hash"
        ),
        "question-windows",
    )
    small = asked.count() <= BROADCAST_WINDOWS
    lengths = sorted(r["length"] for r in asked.select("length").distinct().collect()) or [WINDOW]

    def windows(words: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*[_windows(words, F.lit(n)) for n in lengths])))

    seen = d.select("doc_id", F.explode(let(_words(F.col("text"), False), windows)).alias("w")).select("doc_id", "w.pos", "w.hash")
    lined_up = written(
        seen.join(F.broadcast(asked) if small else asked, "hash")
        .select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"))
        .distinct(),
        "question-candidates",
    )
    items = b.select(F.col("item_id").alias("i"), _words(F.col("text"), True).alias("item_words"))
    holders = d.join(lined_up.select("doc_id").distinct().withColumnRenamed("doc_id", "i"), F.col("doc_id").eqNullSafe(F.col("i")), "left_semi")
    holders = holders.select(F.col("doc_id").alias("k"), _words(F.col("text"), True).alias("doc_words"))
    pairs = (
        lined_up.join(items, F.col("item_id").eqNullSafe(F.col("i")))
        .join(holders, F.col("doc_id").eqNullSafe(F.col("k")))
        .select("doc_id", "item_id", F.size("item_words").alias("n_words"), _overlay().alias("over"))
    )
    n = F.col("n_words")
    needed = F.least(n, F.greatest(F.lit(LEAST), F.least(F.ceil(n / 2), F.lit(ENOUGH) + F.ceil(n / GROWTH))))
    run = F.least(F.lit(LEAST), F.ceil(n / 4))
    pairs = pairs.withColumn("needed", needed).withColumn("run", run).select("doc_id", "item_id", "n_words", "needed", F.explode(_passages()).alias("same"))
    slots = F.filter("same", lambda p: p["item"].startswith("#"))
    distinct_values = F.size(F.array_distinct(F.transform("slots", lambda p: p["item"])))
    judged = pairs.select("*", slots.alias("slots")).select(
        "doc_id",
        "item_id",
        "n_words",
        "needed",
        F.size("same").alias("n_matched"),
        F.size("slots").alias("n_slots"),
        F.size(F.filter("slots", _changed)).alias("n_changed"),
        (F.size(F.array_distinct(F.transform("slots", lambda p: F.struct(p["item"], p["doc"])))) == distinct_values).alias("consistent"),
    )
    told = (n >= LEAST) | (F.col("n_matched") > F.col("n_slots")) | (F.col("n_changed") == 0)
    best = F.max_by(F.struct("n_words", "n_matched", "n_slots", "n_changed"), F.struct("n_matched", -F.col("n_changed")))
    return (
        judged.where(F.col("consistent") & told & (F.col("n_matched") >= F.col("needed")))
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def without_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question.

    Other documents with the same id, or without one, stay."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    found = find_questions(keyed, benchmark, doc_id="_key").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(found, "_key", "left_anti").select(*docs.columns)

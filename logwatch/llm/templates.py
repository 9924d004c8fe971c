"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts are brought into template form: every number, name and unit becomes one
typed placeholder, however many words it has.  All windows of template words
from the documents are hash-joined with those of the benchmark's templates.  A
hit fixes how question and document line up; the two are then compared word by
word.  Where words were inserted or left out, the parts of a question line up
at neighbouring shifts, which are taken together.  Each value of the question
must stand for one value in the document, as it does when a question was
re-parameterised.  Questions too short for a window are looked for word for
word.  Everything is a built-in SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.llm.tables import documents, id_and_text, stored

#: Words of a window; so many in a row must be the same for a question to be compared.
WINDOW = 5
#: Part of a question's words that must stand in the document, in place.
MIN_COVER = 0.8
#: Benchmark windows up to this number (16 bytes each, with little around them) are broadcast; more are shuffled.
BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "0", "\x01", "\x02"
_UNITS = "mm|cm|m|km|inch|inches|feet|miles|mg|g|kg|pounds|ml|l|liters|litres|seconds|minutes|hours|days|weeks|months|years|dollars|euros|cents|percent|degrees|km h|mph"
_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?!\p{N})"
#: A run of capitalised words inside a sentence: after a word or a comma.
_NAMES = rf"(?<=[\p{{L}}\p{{N}},;] ){_CAPITALISED}(?:[ -]{_CAPITALISED})*+"
#: Digits with their separators and decimals; a unit may follow at once.
_NUMBERS = r"(?<![\p{L}\p{M}\p{N}])\p{N}++(?:[.,'  ]\p{N}++)*+"


#: Letters of scripts written without spaces (Thai to Khmer, kana, Han); each is a word of its own.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _marked(text: Column, name: str, number: str) -> Column:
    """The text with each name and number replaced; ``$0`` stands for what was there."""
    free = F.regexp_replace(F.replace(text, F.lit(NAME), F.lit(" ")), _UNSPACED, " $0 ")
    return F.regexp_replace(F.regexp_replace(free, _NAMES, name), _NUMBERS, number)


def _template(text: Column) -> Column:
    """Array of the words in lower case, without punctuation, with typed placeholders."""
    marked = _marked(text, f" {NAME} ", f" {NUMBER} ")
    plain = F.lower(F.trim(F.regexp_replace(marked, r"[^\p{L}\p{M}\p{N}\x01]+", " ")))
    return F.split(F.regexp_replace(plain, rf"(?<=(^| )0 )({_UNITS})(?= |$)", UNIT), " ")


def _values(text: Column) -> Column:
    """What stands at each place of the template: a word, or a whole name or number between marks."""
    marked = _marked(text, f" {NAME}$0{NAME} ", f" {NAME}$0{NAME} ")
    return F.regexp_extract_all(F.lower(marked), F.lit(r"\x01[^\x01]*\x01|[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _words(text: Column) -> Column:
    """Array of the words in lower case, as they are."""
    return F.split(F.lower(F.trim(F.regexp_replace(_marked(text, "$0", " $0 "), r"[^\p{L}\p{M}\p{N}]+", " "))), " ")


def _is_value(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _window_hashes(words: Column, length: int = WINDOW) -> Column:
    """``(at, hash)`` of the windows of ``length`` words that start at each word."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, length)).alias("hash")))


def _broadcast_if_small(windows: DataFrame) -> DataFrame:
    return F.broadcast(windows) if windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS else windows


def _found_word_for_word(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """``doc_id, item_id, first_word, score`` for the items whose words stand in a text one after the other; None without items."""
    whole = items.select("item_id", _words(F.col("text")).alias("words")).filter("words[0] <> ''")
    lengths = [r.n for r in whole.select(F.size("words").alias("n")).distinct().collect()]
    if not lengths:
        return None
    sequences = F.flatten(F.array(*[_window_hashes(F.col("words"), n) for n in lengths]))
    ours = texts.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.inline(sequences))
    hits = ours.join(_broadcast_if_small(whole.select("item_id", F.xxhash64("words").alias("hash"))), "hash")
    return hits.groupBy("doc_id", "item_id").agg(F.min("at").cast("long").alias("first_word")).withColumn("score", F.lit(1.0))


def _with_neighbours(lined_up: DataFrame) -> DataFrame:
    """``doc_id, item_id, shift, near``: each shift alone, and with those at most half a question away.

    ``near`` holds the shifts with the first and last window that hit there.
    """
    distance = F.col("shift") * 2.0 / F.col("words")
    around = Window.partitionBy("doc_id", "item_id").orderBy(distance).rangeBetween(-1, 1)
    this = F.struct("shift", "first", "last")
    near = lined_up.select("doc_id", "item_id", "shift", F.array(this).alias("alone"), F.array_sort(F.collect_list(this).over(around)).alias("all"))
    return near.select("doc_id", "item_id", "shift", F.explode(F.array_distinct(F.array("alone", "all"))).alias("near"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_cover: float = MIN_COVER) -> DataFrame:
    """``doc_id, item_id, first_word, score`` for each question found in a document.

    ``score`` is the part of the question's template that the document holds
    in place, at least ``min_cover``; ``first_word`` is where it begins.
    ``benchmark`` has ``item_id, text``; equal questions are found each by
    its own id.  Questions of fewer than ``WINDOW`` words, or of values only,
    are found where all their words stand as they are.  Null and empty texts
    match nothing; repeated rows count once; rows without an id are left
    out; an empty table on either side gives no rows.
    """
    texts = id_and_text(docs)
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = items.select("item_id", "text", _template(F.col("text")).alias("template"))
    told = F.filter(_window_hashes(F.col("template")), lambda w: F.exists(F.slice("template", w["at"] + 1, WINDOW), lambda x: ~_is_value(x)))
    short = _found_word_for_word(texts, items.filter(F.size(told) == 0))
    windows = _broadcast_if_small(items.select("item_id", F.size("template").alias("words"), F.inline(told)).withColumnRenamed("at", "item_at"))
    ours = texts.select("doc_id", _template(F.col("text")).alias("template")).select("doc_id", F.inline(_window_hashes(F.col("template"))))
    hits = ours.join(windows, "hash").groupBy("doc_id", "item_id", "words", (F.col("at") - F.col("item_at")).alias("shift"))
    lined_up = hits.agg(F.min("item_at").alias("first"), F.max("item_at").alias("last"))
    lined_up = stored(_with_neighbours(lined_up), "templates")  # read twice below; few rows

    named = items.select("item_id", F.col("template").alias("item_template"), _values(F.col("text")).alias("item_values"))
    quoting = texts.join(lined_up.select("doc_id").distinct(), "doc_id", "left_semi")
    quoting = quoting.select("doc_id", _template(F.col("text")).alias("template"), _values(F.col("text")).alias("values"))
    pairs = lined_up.join(quoting, "doc_id").join(named, "item_id")

    def place(word: Column, i: Column) -> Column:
        """Where the document has item word ``i``: at the shift whose hits are closest to it."""
        away = lambda n: F.greatest(n["first"] - i, i - n["last"] - (WINDOW - 1), F.lit(0))
        there = F.filter("near", lambda n: F.get("template", i + n["shift"]) == word)
        return F.array_min(F.transform(there, lambda n: F.struct(away(n).alias("away"), F.abs(n["shift"] - F.col("shift")).alias("off"), (i + n["shift"]).alias("at"))))["at"]

    opposite = F.transform("item_template", lambda word, i: F.struct(i.alias("i"), word.alias("word"), place(word, i).alias("at")))
    compared = pairs.withColumn("same", F.filter(opposite, lambda x: x["at"].isNotNull()))
    # A document word counts once, also if two shifts reach it.
    compared = compared.withColumn("score", F.size(F.array_distinct("same.at")) / F.size("item_template")).filter(F.col("score") >= min_cover)
    slots = F.transform(F.filter("same", lambda x: _is_value(x["word"])), lambda x: F.struct(F.get("item_values", x["i"]).alias("theirs"), F.get("values", x["at"]).alias("ours")))
    found = compared.withColumn("slots", F.array_distinct(slots)).filter(F.size(F.array_distinct("slots.theirs")) == F.size("slots"))
    before = F.slice("values", 1, F.greatest(F.get("same", F.lit(0))["at"] - F.get("same", F.lit(0))["i"], F.lit(0)))
    start = F.regexp_count(F.array_join(before, " "), F.lit(r"[\p{L}\p{M}\p{N}]+")).cast("long")  # a name or number may have several words
    best = found.select("doc_id", "item_id", "score", start.alias("first_word")).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("first_word"))).alias("best"))
    best = best.select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.score")
    return best if short is None else best.unionByName(short)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions of the ``benchmark`` table found in the documents of a data folder."""
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""Benchmark questions found in documents, with other numbers, names or units too.

Texts become templates: every number, name and unit of measure turns into a typed
placeholder. Windows of a document's template are hash-joined with those of all items; a
window that many items share counts only together with a word that tells them apart.
Where they agree, the whole item is laid over the document at that place. The document
leaks the item if enough of the template agrees and the slots are consistent: each value
in the item stands for one value in the document, and the other way round.

Defined cases: null texts, documents without words and rows without an id leak nothing; items of under five
words are not looked for; repeated rows of a document or an item give one row per pair of
ids; empty tables give no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prairie.sources.storage import written

WINDOW = 5
LEAST_LITERAL = 2
LEAST_WORDS = 9
LEAST_SHARE = 0.5
MAX_BROADCAST_WINDOWS = 1_000_000
FEW_ITEMS = 8

#: Marks a name: a capitalised word that does not open a sentence.
NAME_MARK = ""
UNITS = "mm|cm|m|km|g|kg|mg|t|ml|l|s|min|h|hours?|minutes?|days?|weeks?|years?|miles?|feet|inches|pounds?|dollars?|euros?|percent"


def words(text: Column) -> Column:
    """The words and numbers of a text, with one space between them and names marked."""
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    text = F.regexp_replace(text, r"(?<=[\p{L}\d,;:] )(?=\p{Lu})", NAME_MARK)
    return F.trim(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{NAME_MARK}]+", " "))


def template(words_: Column) -> Column:
    """The array of template words: lower case, with ``<name>``, ``<number>`` and ``<unit>``."""
    text = F.regexp_replace(words_, NAME_MARK + r"\S+", "<name>")
    text = F.regexp_replace(text, r"(?<!\S)\d\S*", "<number>")
    text = F.regexp_replace(text, rf"(?<=<number> )(?:{UNITS})(?!\S)", "<unit>")
    return F.split(F.lower(text), " ")


def window_hashes(tokens: Column) -> Column:
    """A hash of every window of five template words."""

    def hashes(tokens: Column) -> Column:
        last = F.size(tokens) - WINDOW + 1
        places = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1))))
        return F.transform(places, lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))

    # As the element of an array, the template is worked out once and not for each window.
    return F.transform(F.array(tokens), hashes)[0]


def least_agreement(n_words: Column) -> Column:
    """How many words of an item of ``n_words`` must agree."""
    return F.greatest(F.least(F.lit(LEAST_WORDS), n_words), F.ceil(n_words * LEAST_SHARE))


def count_sharers(windows: DataFrame) -> DataFrame:
    """``windows`` with the number of items that have each, as ``n_items``."""
    return windows.join(windows.groupBy("window").agg(F.countDistinct("item_id").alias("n_items")), "window")


def find_places(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Where documents have a window that few items share: ``doc_id, item_id, shift``.

    ``probes`` has doc_id, n and window, ``windows`` item_id, at and window.
    """
    few = count_sharers(windows).where(F.col("n_items") <= FEW_ITEMS)
    found = probes.join(few, "window")
    return found.select("doc_id", "item_id", (F.col("n") - F.col("at")).alias("shift")).distinct()


def telling_words(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Words that a document must share besides a common window: ``window, gap, word, item_id, at``.

    If a given number of an item's words must agree, not all of its rarest ones can differ. So
    of the words around a window, as many of the rarest are kept as hold at least one that
    agrees wherever the item is found. An item that is nothing but the window has it as its word.
    """
    around = windows.join(items, ["item_id", "version"]).select(
        "item_id", "version", "at", "window", F.size("item").alias("n_words"), F.posexplode("item").alias("place", "word"))
    around = around.withColumn("gap", F.col("place") - F.col("at")).where(
        (F.col("gap") < 0) | (F.col("gap") >= WINDOW) | ((F.col("n_words") == WINDOW) & (F.col("gap") == 0)))
    around = written(around, "around")
    shared = around.groupBy("window", "gap", "word").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("item_id", "version", "at").orderBy("n", "gap")
    ranked = around.join(shared, ["window", "gap", "word"]).withColumn("rank", F.row_number().over(rarest))
    kept = ranked.where(F.col("rank") <= F.col("n_words") - least_agreement(F.col("n_words")) + 1)
    return kept.select("window", "gap", "word", "item_id", "at").distinct()


def find_common_places(hits: DataFrame, windows: DataFrame, items: DataFrame, texts: DataFrame) -> DataFrame:
    """Where documents have a window that many items share, and a telling word of an item at its place."""
    common = written(count_sharers(windows).where(F.col("n_items") > FEW_ITEMS), "common")
    telling = written(telling_words(common, items), "telling-words")
    gaps = telling.groupBy("window").agg(F.collect_set("gap").alias("gaps"))
    hits = written(hits.join(gaps, "window"), "common-hits")
    docs = texts.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", template(F.col("doc_words")).alias("doc"))

    def word_at(gap: Column) -> Column:
        place = F.col("n") + gap
        return F.struct(gap.alias("gap"), F.when(place >= 0, F.get("doc", place)).alias("word"))

    near = hits.join(docs, "doc_id").select("doc_id", "n", "window", F.inline(F.transform("gaps", word_at)))
    found = near.join(telling, ["window", "gap", "word"])
    return found.select("doc_id", "item_id", (F.col("n") - F.col("at")).alias("shift")).distinct()


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` of the item found, and ``n_changed`` slot values.

    ``items`` has item_id and text. An item's occurrence must cover half of its words and
    nine at least, or all of a shorter item, with five words in a row of which two are no
    slots. Every such occurrence is found. Documents are probed at every word: words that
    are no slots may differ too, such as a name that opens a sentence, and leave only a few
    windows that agree.
    """
    items = items.select(F.col("item_id"), words(F.col("text")).alias("item_words"))
    items = items.withColumn("item", template(F.col("item_words"))).where(F.size("item") >= WINDOW)
    items = items.dropDuplicates(["item_id", "item_words"]).withColumn("version", F.xxhash64("item_words"))
    items = written(items, "items")

    literal = F.size(F.filter(F.slice("item", F.col("at") + 1, WINDOW), lambda word: ~word.startswith("<")))
    windows = items.select("item_id", "version", "item", F.posexplode(window_hashes(F.col("item"))).alias("at", "window"))
    windows = written(windows.where(literal >= LEAST_LITERAL).select("item_id", "version", "at", "window"), "windows")

    texts = documents.select(F.col("doc_id"), words(F.col("text")).alias("doc_words"))
    probes = texts.select("doc_id", F.posexplode(window_hashes(template(F.col("doc_words")))).alias("n", "window"))
    known = windows.select("window").distinct()
    known = F.broadcast(known) if windows.count() <= MAX_BROADCAST_WINDOWS else known
    hits = written(probes.join(known, "window", "left_semi").distinct(), "hits")
    common = find_common_places(hits, windows, items.select("item_id", "version", "item"), texts)
    places = written(find_places(hits, windows).union(common).distinct(), "places")

    suspects = texts.join(places.select("doc_id").distinct(), "doc_id", "left_semi")
    laid = suspects.withColumn("doc", template(F.col("doc_words"))).join(places, "doc_id").join(items, "item_id")
    item_from, doc_from = F.greatest(-F.col("shift"), F.lit(0)) + 1, F.greatest("shift", F.lit(0)) + 1
    length = F.least(F.size("item") - item_from, F.size("doc") - doc_from) + 1

    def part(tokens: Column, start: Column) -> Column:
        return F.slice(tokens, start, length)

    agreed = F.filter(
        F.arrays_zip(
            part(F.col("item"), item_from).alias("slot"),
            part(F.col("doc"), doc_from).alias("found"),
            part(F.split("item_words", " "), item_from).alias("old"),
            part(F.split("doc_words", " "), doc_from).alias("new"),
        ),
        lambda word: word["slot"] == word["found"],
    )
    slots = F.array_distinct(F.filter("agreed", lambda word: word["slot"].startswith("<")))
    one_to_one = (F.size(F.array_distinct("slots.old")) == F.size("slots")) & (
        F.size(F.array_distinct("slots.new")) == F.size("slots")
    )
    share = F.size("agreed") / F.size("item")
    return (
        laid.select("doc_id", "item_id", "item", agreed.alias("agreed"))
        .select("doc_id", "item_id", "item", F.size("agreed").alias("n"), share.alias("share"), slots.alias("slots"))
        .where((F.col("n") >= F.least(F.lit(LEAST_WORDS), F.size("item"))) & (F.col("share") >= LEAST_SHARE) & one_to_one)
        .select("doc_id", "item_id", "share", F.size(F.filter("slots", lambda s: s["old"] != s["new"])).alias("n_changed"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", -F.col("n_changed"))).alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.col2")).alias("n_changed"))
    )

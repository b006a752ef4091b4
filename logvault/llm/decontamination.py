"""Benchmark decontamination with a positional inverted index of the corpus.

The index lists where each test term stands in the training texts. Every window of the
test items is looked up from its rarest term: the term's postings, moved back by its place
in the window, give the possible starts; the next rarest term's postings must agree; and
the starts that remain are compared word by word. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault.llm.components import Written
from logvault.llm.text_ids import TEXT_ID, with_text_id

#: Everything between words: ASCII other than digits and letters, after lower-casing A-Z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; NULL and wordless texts have none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


#: Test terms that are sent to all tasks at once; more are looked up in several passes.
TERMS_AT_ONCE = 500_000


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(item, window, phrase): every run of ``width`` words of each item.

    An item with fewer words is one window; an item without words has none.
    """
    words = items.select(F.col(key).alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0").distinct()
    return words.select(
        "item", F.explode(F.expr(f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)), i -> slice(words, i, {width}))")).alias("phrase")
    ).distinct().withColumn("window", F.xxhash64("item", "phrase"))


def term_occurrences(docs: DataFrame, text: str, terms: DataFrame, written: Written) -> DataFrame:
    """(text id, position, term) wherever one of ``terms`` stands in the texts."""
    passes = terms.count() // TERMS_AT_ONCE + 1
    found = None
    for k in range(passes):
        some = terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k)
        placed = with_text_id(docs, text).select(*TEXT_ID, F.posexplode(words_of(F.col(text))).alias("position", "term"))
        part = placed.join(F.broadcast(some), "term")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_words(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", width: int = 13
) -> DataFrame:
    """(key, n_words, hits, items) of every row of ``docs``.

    ``hits`` holds the word positions inside any occurrence of a test window, ``items``
    the keys of the items with such windows. NULL and wordless texts have no hits, and
    an empty test table hits nothing. Repeated rows get equal results.
    """
    written = Written(docs.sparkSession, "contaminated_words")
    docs = docs.select(key, text)
    windows = written(item_windows(items, item_key, item_text, width), "windows")
    terms = windows.select(F.explode("phrase").alias("term")).distinct()

    # A window with a term that the corpus lacks can't occur. The others start from their
    # two rarest terms.
    seen = written(term_occurrences(docs, text, terms, written).groupBy("term").agg(F.count("*").alias("seen")), "seen")
    rarest = (
        windows.select("window", F.size("phrase").alias("n"), F.posexplode("phrase").alias("place", "term"))
        .join(seen, "term")
        .groupBy("window", "n")
        .agg(F.sort_array(F.collect_list(F.struct("seen", "place", "term"))).alias("terms"))
        .where("size(terms) = n")
        .select("window", F.expr("terms[0]").alias("first"), F.expr("terms[least(1, n - 1)]").alias("second"))
    )
    rarest = written(rarest.select("window", "first.*", F.col("second.place").alias("next_place"), F.col("second.term").alias("next_term")), "rarest")

    anchors = rarest.select("term").union(rarest.select("next_term")).distinct()
    index = written(term_occurrences(docs, text, anchors, written).distinct(), "index")
    starts = (
        index.join(rarest, "term")
        .select(*TEXT_ID, "window", (F.col("position") - F.col("place")).alias("start"), "next_place", F.col("next_term").alias("term"))
        .where("start >= 0")
        .withColumn("position", F.expr("start + next_place"))
        .join(index, [*TEXT_ID, "position", "term"], "left_semi")
    )
    likely = written(
        starts.join(windows, "window").groupBy(*TEXT_ID).agg(F.collect_list(F.struct("start", "phrase", "item")).alias("likely")), "likely"
    )
    # Copies of a text are merged before the shuffle, so that none fills a task with them.
    exact = (
        with_text_id(docs.select(text), text).dropDuplicates(TEXT_ID).join(likely, TEXT_ID)
        .select(*TEXT_ID, words_of(F.col(text)).alias("words"), "likely")
        .select(*TEXT_ID, F.expr("filter(likely, x -> slice(words, x.start + 1, size(x.phrase)) = x.phrase)").alias("exact"))
        .where("size(exact) > 0")
        .select(
            *TEXT_ID,
            F.expr("array_distinct(flatten(transform(exact, x -> sequence(x.start, x.start + size(x.phrase) - 1))))").alias("hits"),
            F.expr("array_distinct(exact.item)").alias("items"),
        )
    )
    exact = written(exact, "exact")
    counted = with_text_id(docs, text).select(key, *TEXT_ID, F.size(words_of(F.col(text))).cast("bigint").alias("n_words"))
    item = items.schema[item_key].dataType.simpleString()
    return counted.join(exact, TEXT_ID, "left").select(
        key, "n_words", F.coalesce("hits", F.expr("cast(array() as array<int>)")).alias("hits"), F.coalesce("items", F.expr(f"cast(array() as array<{item}>)")).alias("items")
    )

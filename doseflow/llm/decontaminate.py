"""Find and remove passages of benchmark items in training documents.

Texts are compared as sequences of words (runs of ASCII letters and digits and of any
other characters beyond ASCII; A-Z equal a-z).  To look at few windows, a document is first
cut into aligned blocks of about half a window: every window contains a whole block, so
only windows around a block that the benchmark has are compared, word for word.  The
blocks and n-grams of the benchmark go to every task as hash sets while they are small;
larger ones are shuffled, with the few words around each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.operators.relational import bounded_broadcast
from doseflow.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
#: Blocks, passages or hits that are broadcast at most; more of them are shuffled.
BROADCAST_ROWS = 1_000_000
#: Hits carry their passages, so their text is bounded too.
HIT_CHARS = 1 << 25
WORD = r"[0-9A-Za-z\\x{80}-\\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HITS = "array<struct<at:int,words:int,passage:string>>"


def _words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{WORD}', 0)"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, passage, words): all runs of ``window`` words of each item, lower-cased.

    A shorter item is one window as a whole; an item without words has none.
    """
    words = benchmark.select("item_id", F.translate("text", UPPER, LOWER).alias("text"))
    words = words.select("item_id", F.expr(_words("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return words.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.array_join(F.slice("w", F.col("at"), window), " ").alias("passage"),
        F.least(F.size("w"), F.lit(window)).alias("words")).distinct()


def passage_hits(texts: DataFrame, windows: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Benchmark passages in ``texts``: its columns but ``text``, and at (first word), words, passage.

    A passage may come back more than once for the same place.
    """
    keys = [c for c in texts.columns if c != "text"]
    passages = windows.select("passage", "words").distinct()
    lengths = [r.words for r in passages.select("words").distinct().collect()]  # one per window length
    if not lengths:
        return texts.where("false").select(*keys, F.lit(0).alias("at"), F.lit(0).alias("words"), F.lit("").alias("passage"))
    half, block = "(words + 1) div 2", "xxhash64(words, array_join(slice({}, {}, int(half)), ' ')) AS block"
    wanted = (passages.selectExpr("words", f"{half} AS half", "split(passage, ' ') AS w")
              .selectExpr("*", "explode(sequence(1, int(words - half + 1))) AS at")
              .selectExpr(block.format("w", "at")).distinct())
    around = (texts.select(*keys, F.translate("text", UPPER, LOWER).alias("text")).selectExpr(*keys, f"{_words('text')} AS w")
              .select("*", F.explode(F.lit(sorted(lengths))).alias("words")).where("size(w) >= words")
              .selectExpr("*", f"{half} AS half").selectExpr("*", "explode(sequence(0, int((size(w) - half) div half))) AS k")
              .selectExpr(*keys, "words", block.format("w", "int(k * half + 1)"),
                          "int(greatest(0, k * half - words + half)) AS first", "int(least(k * half, size(w) - words)) AS last", "w")
              .selectExpr(*keys, "words", "block", "first", "last", "slice(w, first + 1, last - first + words) AS near"))
    near = around.join(bounded_broadcast(wanted, broadcast_rows), "block").selectExpr(
        *keys, "words", "first", "near", "explode(sequence(first, last)) AS at")
    found = near.selectExpr(*keys, "at", "words", "array_join(slice(near, at - first + 1, words), ' ') AS passage")
    return found.join(bounded_broadcast(passages, broadcast_rows), ["passage", "words"]).select(*keys, "at", "words", "passage")


def _text_keys(text: str) -> dict[str, Column]:
    return {"_text_key": F.xxhash64(text), "_text_check": F.hash(text)}


def find_passages(spark: SparkSession, docs: DataFrame, windows: DataFrame, text: str = "text",
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add ``n_words`` and ``test_hits`` (first word, number of words, passage) to every row.

    Null and empty texts have no words and no hits.  Columns of these names are replaced.
    Hits are joined to the rows by two hashes of the text.
    """
    ensure_checkpoint_dir(spark)
    keys = _text_keys(text)
    hits = passage_hits(docs.select(F.col(text).alias("text"), *[c.alias(k) for k, c in keys.items()]), windows, broadcast_rows)
    grouped = hits.groupBy(*keys).agg(F.collect_set(F.struct("at", "words", "passage")).alias("_hits")).checkpoint()
    counted = docs.withColumns({**keys, "n_words": F.expr(f"size({_words(text)})")})
    found = counted.join(bounded_broadcast(grouped, broadcast_rows, HIT_CHARS), [*keys], "left")
    return found.withColumn("test_hits", F.coalesce("_hits", F.expr(f"cast(array() AS {HITS})"))).drop(*keys, "_hits")


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                        window: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The documents without any benchmark window, with the columns they came with."""
    ensure_checkpoint_dir(spark)
    keyed = docs.select(F.struct("*").alias("row"), "text", *[c.alias(k) for k, c in _text_keys("text").items()])
    hits = passage_hits(keyed.drop("row"), benchmark_windows(benchmark, window), broadcast_rows)
    found = hits.select(*_text_keys("text")).distinct().checkpoint()
    return keyed.join(bounded_broadcast(found, broadcast_rows), found.columns, "left_anti").select("row.*")


def mask_passages(found: DataFrame) -> DataFrame:
    """Add ``clean_words``: the words of each text that no hit covers, in order.

    Takes the result of :func:`find_passages`; use it to keep a document but drop its
    benchmark passages.
    """
    return found.withColumn("clean_words", F.expr(f"""transform(array(struct({_words('text')} AS w,
        {_covered('test_hits')} AS c)), x -> filter(x.w, (word, i) -> NOT array_contains(x.c, i)))[0]"""))


def _covered(hits: str) -> str:
    return f"array_distinct(flatten(transform({hits}, h -> sequence(h.at, h.at + h.words - 1))))"


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document.

    Columns: doc_id, n_words, n_hit (words inside a passage), n_items (items with a passage
    in the document), items_sha256 (their sorted ids, comma-joined), contaminated.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    windows = benchmark_windows(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = find_passages(spark, docs, windows).select(
        "row", "doc_id", "n_words",
        F.expr(f"size({_covered('test_hits')})").alias("n_hit"),
        F.explode_outer(F.array_distinct(F.col("test_hits.passage"))).alias("passage"))
    items = found.join(windows.select("passage", "item_id"), "passage", "left")
    grouped = items.groupBy("row", "doc_id", "n_words", "n_hit").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return grouped.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

"""Audit how far the vocabulary of each source differs from the other sources of its language.

Every source gives every term a share of its words.  The divergence of a source from another sums
(p - q)^2 / q over all terms, and depends on a term only through its counts in the two sources.
So one-hot columns stand for (source, count) and rows for terms; that matrix multiplied by its
transpose holds, for all pairs of sources at once, how many terms have which two counts.  Tasks
multiply blocks of terms of like frequency, whose products are small, and Spark prices the cells.
Terms that a source lacks have no column: their part follows from sums over the other counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat.session import checkpoint_root, configure

_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_PIECE = 1 << 20  # characters of a text taken at a time
_ENTRIES = 1 << 19  # counts that a task holds before it sends them on
_COLUMNS = 1024  # columns of a dense block
_CELLS = "lang string, source string, level long, other string, other_level long, terms long"


def _terms(text: str) -> Iterator[list[str]]:
    """A text's terms, with only A-Z lower-cased, a piece of the text at a time."""
    start = 0
    while start < len(text):
        end = start + _PIECE
        rest = _TERM.match(text, end) if end < len(text) else None
        end = rest.end() if rest else end
        yield _TERM.findall(text[start:end].encode().lower().decode())  # bytes.lower changes A-Z alone
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (n) and documents (docs) of each term in each (lang, source) of a task's rows."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}
    entries = 0

    def sent() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            columns = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            columns += [pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64()), pa.array(map(docs.get, n), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            before, distinct = len(n), set()
            for terms in _terms(text):
                n.update(terms)
                distinct.update(terms)
            docs.update(distinct)
            entries += len(n) - before
            if entries > _ENTRIES:
                yield from sent()
                groups, entries = {}, 0
    yield from sent()


def _multiply(row: np.ndarray, column: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nonzero cells (i, j, n), i < j, of the product of a one-hot matrix's transpose with itself.

    Entries are sorted by row.  Rows are halved until they share few columns; a row that has many
    by itself is multiplied a block of columns at a time.
    """
    columns, at = np.unique(column, return_inverse=True)
    rows = int(row[-1] - row[0]) + 1
    if rows > 1 and (len(columns) > _COLUMNS or rows > 4 * _COLUMNS):
        middle = np.searchsorted(row, row[0] + rows // 2)
        for part in (slice(None, middle), slice(middle, None)):
            if len(row[part]):
                yield from _multiply(row[part], column[part])
        return
    blocks = range(0, len(columns), _COLUMNS)
    for a in blocks:
        for b in blocks[a // _COLUMNS :]:
            sides = []
            for first in (a, b):
                inside = (at >= first) & (at < first + _COLUMNS)
                side = np.zeros((rows, min(_COLUMNS, len(columns) - first)), np.float32)
                side[row[inside] - row[0], at[inside] - first] = 1
                sides.append(side)
            product = sides[0].T @ sides[1]  # exact: no cell exceeds the number of rows
            i, j = np.nonzero(np.triu(product, 1) if a == b else product)
            yield columns[a + i], columns[b + j], product[i, j].astype(np.int64)


def _joint_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many terms have which two counts in which two sources."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.compute.equal(langs.indices, code))["counts"]
            row = np.repeat(np.arange(len(rows)), pa.compute.list_value_length(rows).to_numpy())
            entries = rows.flatten()
            sources = entries.field("source").dictionary_encode()
            levels, level = np.unique(entries.field("n").to_numpy(), return_inverse=True)
            names = sources.dictionary
            column = sources.indices.to_numpy().astype(np.int64) * len(levels) + level
            for i, j, n in _multiply(row, column):
                columns = [
                    pa.array([lang] * len(n), pa.string()),
                    names.take(pa.array(i // len(levels))), pa.array(levels[i % len(levels)]),
                    names.take(pa.array(j // len(levels))), pa.array(levels[j % len(levels)]), pa.array(n),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "level", "other", "other_level", "terms"])


def _share(count: str, total: str) -> str:
    """A term's smoothed share of a source's words, in billionths, at least one."""
    return f"(1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * 1000000000) DIV ({total} + v))"


def _price(p: str, q: str) -> str:
    return f"((({p} - {q}) * ({p} - {q})) DIV {q})"


def source_divergence(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Divergence of every source from the others of its language, and the terms that set it apart.

    Columns lang, source, part, item, value, rank.  Part 'pair' has a row for each other source of
    the language; part 'term' the ``top`` terms that the source uses more than the language as a
    whole.  Terms count if ``least_documents`` documents of the language have them.  Null texts,
    languages and sources count as empty ones; each row of a repeated document counts.  Sources
    without any term take part with even shares.  Shares and prices are exact integers.  An empty
    table gives no rows.
    """
    checkpoint_root(configure(documents.sparkSession))
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # Tasks have summed their own rows, so these are dealt by term at once, for both groupings.
    by_source = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = (
        by_source.groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .filter(F.col("docs") >= least_documents)
        .drop("docs")
        .checkpoint()  # a term's counts are at most one for each source
    )
    single = terms.select("lang", "term", "total", F.inline("counts"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("total").alias("lang_words"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(single.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select("lang", "source", F.coalesce("words", F.lit(0)).alias("words"), F.coalesce("v", F.lit(0)).alias("v"), "lang_words")
        .checkpoint()
    )

    typical = (
        single.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), F.expr(_share("n", "words")).alias("p"), F.expr(_share("total", "lang_words")).alias("q"))
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), "item", F.expr(_price("p", "q")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    other = groups.select("lang", F.col("source").alias("other"), F.col("words").alias("other_words"))
    pairs = groups.join(other, "lang").filter("source != other").select("lang", "source", "other", "words", "other_words", "v")
    cells = terms.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total").select("lang", "counts")
    cells = cells.mapInArrow(_joint_cells, _CELLS)
    # p0 and q0 are the shares of a term that the source, or the other one, lacks.
    none = [f"{_share('0', 'words')} AS p0", f"{_share('0', 'other_words')} AS q0"]
    none_none = _price("p0", "q0")
    start = pairs.filter("v > 0").selectExpr("lang", "source", "other", "v", *none).selectExpr("lang", "source", "other", f"v * {none_none} AS value")
    own = single.groupBy("lang", "source", F.col("n").alias("level")).agg(F.count(F.lit(1)).alias("terms"))
    one_sided = (
        own.join(pairs, ["lang", "source"])
        .selectExpr("lang", "source", "other", "terms", f"{_share('level', 'words')} AS p", *none)
        .selectExpr("lang", "source", "other", f"terms * ({_price('p', 'q0')} - {none_none}) AS value")
    ).unionByName(
        own.withColumnRenamed("source", "other").join(pairs, ["lang", "other"])
        .selectExpr("lang", "source", "other", "terms", f"{_share('level', 'other_words')} AS q", *none)
        .selectExpr("lang", "source", "other", f"terms * ({_price('p0', 'q')} - {none_none}) AS value")
    )
    shared = (
        cells.selectExpr("lang", "terms", "inline(array(struct(source, level, other, other_level), struct(other AS source, other_level AS level, source AS other, level AS other_level)))")
        .join(pairs, ["lang", "source", "other"])
        .selectExpr("lang", "source", "other", "terms", f"{_share('level', 'words')} AS p", f"{_share('other_level', 'other_words')} AS q", *none)
        .selectExpr("lang", "source", "other", f"terms * ({_price('p', 'q')} - {_price('p', 'q0')} - {_price('p0', 'q')} + {none_none}) AS value")
    )
    priced = start.unionByName(one_sided).unionByName(shared).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    distance = (
        pairs.select("lang", "source", "other").join(priced, ["lang", "source", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(order))
    )
    return distance.unionByName(typical).select("lang", "source", "part", "item", "value", "rank")


def source_divergence_report(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise divergence of the documents' sources, and each source's most typical terms."""
    return source_divergence(spark.read.parquet(f"{base}/documents.parquet").select("lang", "source", "text"))


# Reference SQL (DuckDB), written from the definition: every term of a language against every source.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT s.lang, s.source, k.term, k.total, coalesce(w.n, 0)::HUGEINT AS n
  FROM sources s JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) w USING (lang, source, term)
),
shares AS (
  SELECT *, 1 + 1000000000 * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p,
         1 + 1000000000 * (total + 1) // (sum(total) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS q
  FROM counts
),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         (SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) FROM shares x JOIN shares y USING (lang, term)
          WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 200"""

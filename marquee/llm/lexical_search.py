"""Ranked lexical search: the best documents for each query text, by term weights and term frequencies.

Documents are cut down to the terms that occur in some query. Their term
vectors, most frequent term first, are inserted into a tree in which documents
with equal beginnings share a path. Each node knows, for its whole subtree, the
highest frequency of every term and the smallest length norm, which bound the
score of any document below it. A query walks the tree depth first, the most
promising branch first, and leaves out every branch that cannot beat the
documents it has.

Each task builds trees of a bounded number of documents, one after the other,
and keeps only its best documents per query between them.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.grouping import stored
from marquee.llm.text import encoded

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
#: Terms of documents that one tree holds, and documents in a leaf.
TREE_TERMS, LEAF_DOCS = 2_000_000, 64
VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"
BEST = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _vectors(numbers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value.get
        for batch in batches:
            n, terms, counts, ends = [], [], [], [0]
            for text in encoded(batch):
                words = terms_of(text)
                found = Counter(map(known, words))
                found.pop(None, None)
                n.append(len(words))
                terms += found.keys()
                counts += found.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int64()),
                *[pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, counts)],
            ], names=["doc_id", "n", "terms", "counts"])

    return run


def gain(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """How much of a term's weight a document gets; rises with the count, falls with the length norm."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * norms)


def _highest(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its highest count."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.maximum.reduceat(counts[order], new)


class DocumentTree:
    """Documents with their term vectors, in a tree over common beginnings.

    ``ends`` has one more entry than there are documents: document ``i`` has
    ``terms[ends[i]:ends[i + 1]]`` with their ``counts``. Terms are numbered
    from the most frequent one on.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        sizes = np.diff(ends)
        inside = np.lexsort((terms, np.repeat(np.arange(len(ids)), sizes)))
        terms, counts = terms[inside], counts[inside]
        path = terms.astype(">u4").tobytes()
        keys = [path[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        order = np.array(sorted(range(len(ids)), key=lambda i: (keys[i], ids[i])), dtype=np.int64)
        self.ids, self.norms, sizes = ids[order], norms[order], sizes[order]
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(ends[:-1][order] - self.ends[:-1], sizes) + np.arange(self.ends[-1])
        self.terms, self.counts = terms[take], counts[take].astype(np.int64)
        self._grow()
        self._bound(n_terms)

    def _grow(self) -> None:
        """Nodes as ranges of documents, parents before children; a node's children follow one another."""
        self.first, self.last, self.children, parents = [0], [len(self.ids)], [], [-1]
        node = 0
        while node < len(self.first):
            a, b = self.first[node], self.last[node]
            borders = [] if b - a <= LEAF_DOCS else self._branches(a, b)
            self.children.append((len(self.first), len(self.first) + len(borders) - 1) if borders else None)
            for x, y in zip(borders, borders[1:]):
                self.first.append(x)
                self.last.append(y)
                parents.append(node)
            node += 1
        self.parents = np.array(parents)

    def _branches(self, a: int, b: int) -> list[int]:
        """Borders between the branches of documents ``a`` to ``b``; small neighbouring branches are taken together."""
        x, y = self.terms[self.ends[a] : self.ends[a + 1]], self.terms[self.ends[b - 1] : self.ends[b]]
        shared = min(len(x), len(y))
        apart = np.flatnonzero(x[:shared] != y[:shared])
        depth = int(apart[0]) if len(apart) else shared
        at = self.ends[a:b] + depth
        deeper = at < self.ends[a + 1 : b + 1]
        following = np.where(deeper, self.terms[np.minimum(at, len(self.terms) - 1)].astype(np.int64), -1)
        changes = (np.flatnonzero(np.diff(following)) + a + 1).tolist()
        if not changes:  # all vectors hold the same terms
            changes = list(range(a + LEAF_DOCS, b, LEAF_DOCS))
        borders = [a]
        for change, after in zip(changes, [*changes[1:], b]):
            if after - borders[-1] > LEAF_DOCS:
                borders.append(change)
        return [*borders, b]

    def _bound(self, n_terms: int) -> None:
        """Highest count of each term and smallest norm and id below each node, listed by term."""
        n = len(self.first)
        self.least_norm, self.least_id = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).max)
        leaves = np.array([k for k in range(n) if self.children[k] is None])
        leaves = leaves[np.argsort(np.array(self.first)[leaves])]
        starts = np.array(self.first)[leaves]
        self.least_norm[leaves] = np.minimum.reduceat(self.norms, starts)
        self.least_id[leaves] = np.minimum.reduceat(self.ids, starts)
        for k in range(n - 1, 0, -1):
            up = self.parents[k]
            self.least_norm[up] = min(self.least_norm[up], self.least_norm[k])
            self.least_id[up] = min(self.least_id[up], self.least_id[k])
        owner = np.repeat(leaves, np.diff(np.append(self.ends[starts], len(self.terms))))
        keys, counts = _highest(self.terms.astype(np.int64) * n + owner, self.counts)
        levels = [(keys, counts)]
        while len(keys):
            up = self.parents[keys % n]
            keys, counts = _highest((keys - keys % n + up)[up >= 0], counts[up >= 0])
            levels.append((keys, counts))
        keys, self.top = _highest(*(np.concatenate(x) for x in zip(*levels)))
        self.node = keys % n
        self.by_term = np.searchsorted(keys // n, np.arange(n_terms + 1))

    def search(self, terms: list[int], weights: np.ndarray, wanted: int, best: list[tuple[int, int]]) -> None:
        """Brings the heap ``best`` of ``(score, -id)`` up to date with this tree's documents.

        ``weights`` has the weight of every term, 0 for terms that are not asked for.
        """
        bounds = np.zeros(len(self.first), dtype=np.int64)
        for t in terms:
            own = slice(self.by_term[t], self.by_term[t + 1])
            bounds[self.node[own]] += weights[t] * gain(self.top[own], self.least_norm[self.node[own]])
        stack = [0]
        while stack:
            node = stack.pop()
            bound = int(bounds[node])
            if not bound or len(best) == wanted and (bound, -int(self.least_id[node])) <= best[0]:
                continue
            if (children := self.children[node]) is not None:
                own = np.arange(*children)
                stack += own[np.argsort(bounds[own], kind="stable")].tolist()
                continue
            a, b = self.first[node], self.last[node]
            x, y = self.ends[a], self.ends[b]
            asked = np.flatnonzero(weights[self.terms[x:y]]) + x
            doc = np.searchsorted(self.ends[a : b + 1], asked, "right") - 1
            scores = np.zeros(b - a, dtype=np.int64)
            np.add.at(scores, doc, weights[self.terms[asked]] * gain(self.counts[asked], self.norms[a + doc]))
            enough = scores >= best[0][0] if len(best) == wanted else scores > 0
            for k in np.flatnonzero(enough).tolist():
                one = int(scores[k]), -int(self.ids[a + k])
                if len(best) < wanted:
                    heapq.heappush(best, one)
                elif one > best[0]:
                    heapq.heapreplace(best, one)


def _search(queries, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, ranks, weights, n_docs, n_words = queries.value
        best: list[list] = [[] for _ in asked]
        waiting: list[pa.RecordBatch] = []
        size = 0

        def search() -> None:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            ids, n = (rows.column(c).to_numpy() for c in ("doc_id", "n"))
            terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
            terms = terms if isinstance(terms, pa.ListArray) else terms.chunk(0)
            counts = counts if isinstance(counts, pa.ListArray) else counts.chunk(0)
            ends = terms.offsets.to_numpy().astype(np.int64)
            tree = DocumentTree(
                ids, 75 + 25 * n * n_docs // n_words, ends - ends[0], ranks[terms.flatten().to_numpy()], counts.flatten().to_numpy(), len(ranks))
            own = np.zeros(len(ranks), dtype=np.int64)
            for heap, query in zip(best, asked):
                own[list(query)] = [weights[t] * k for t, k in query.items()]
                tree.search(list(query), own, wanted, heap)
                own[list(query)] = 0

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                waiting.append(part)
                size += len(part.column("terms").flatten()) + part.num_rows
                if size >= TREE_TERMS:
                    search()
                    waiting, size = [], 0
        if waiting:
            search()
        rows = [(q, -i, score) for q, heap in enumerate(best) for score, i in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int32(), pa.int64(), pa.int64()))],
            names=["query", "doc_id", "score"])

    return run


def ranked_documents(docs: DataFrame, queries: DataFrame, *, wanted: int = 20, block_bytes: int = 2 << 20) -> DataFrame:
    """The ``wanted`` best documents of each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of letters and
    digits. A term's weight falls with the number of documents that hold it; a
    document scores the more the more often it has a term and the shorter it is.
    All arithmetic is in whole numbers, so results do not depend on the order of
    the rows. Only scores above 0 count; equal scores rank by ``doc_id``.

    Null and empty texts have no terms. Documents without an id count in the
    statistics but are not ranked. Repeated rows are ranked each. Queries
    without known terms, and all queries if there are no documents, have no
    rows. Queries are sent to the tasks in blocks of about ``block_bytes`` of
    text, and the documents are read once per block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = queries.where("text is not null").select("item_id", "text")
    kind = items.schema["item_id"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-size // block_bytes) or 1, None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        asked = [Counter(terms_of(r.text.encode("utf-8", "surrogatepass"))) for r in block]
        numbers = {t: i for i, t in enumerate(dict.fromkeys(t for a in asked for t in a))}
        vectors = stored(texts.mapInArrow(_vectors(spark.sparkContext.broadcast(numbers)), VECTORS), "term-vectors")
        totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(numbers), dtype=np.int64)
        for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[r["term"]] = r["count"]
        order = np.argsort(-holding, kind="stable")
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = np.arange(len(order))
        weights = [int(np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * df + 1)))) for df in holding[order].tolist()]
        by_rank = [{int(ranks[numbers[t]]): n for t, n in a.items()} for a in asked]
        shared = spark.sparkContext.broadcast((by_rank, ranks, weights, *totals))
        best = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(_search(shared, wanted), BEST)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"query int, item_id {kind.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        part = best.withColumn("rank", place).where(F.col("rank") <= wanted).join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found

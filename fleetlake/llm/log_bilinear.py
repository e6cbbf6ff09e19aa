"""A log-bilinear language model: trained across the cluster, scores every document.

Every counted word belongs to a group of words that keep similar company. The two preceding words
give the probability of the group, then of the word in its group, so each step sums few terms.
Training is noise-contrastive: the model learns to tell each word from a few drawn by frequency,
which needs no sums. Scores are normalised exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.blocks import Report, all_replies, cut_slices, document_blocks, look_up
from fleetlake.llm.words import batch_words, owners, parts
from fleetlake.session import shared_table

#: Words with vectors of their own: so many times the root of the number of distinct words.
OWN_WORDS, LEAST_OWN = 4, 1024
#: Groups for one slice of text; they grow with the fourth root of the slices, as the words in each do.
GROUPS = 64
#: Kinds of words that each slice of the vocabulary finds first; the words of a kind share their group.
KINDS = 256
#: Words on either side that count as a word's company, and the numbers that describe it.
REACH, TRAITS = 16, 16
WIDTH = 16
MINIBATCH = 8192
ROUNDS = 4
RATE = 0.05
#: Words of noise for each word learned, and as many groups.
NOISE = 3
#: Copies of the model trained side by side: so many times the root of the slices of text.
COPIES = 4
#: The logarithm of a probability that counts as none.
NEVER = -1e4
FOLDS, HELD_OUT = 7, 2
#: Stands for the end of a text; no word hashes to it but by chance.
END = np.uint64(0xE0D0F0A0B0C0D0E1)
ASKED = np.dtype([("count", np.uint32), ("company", np.uint8, TRAITS)])
ANSWERED = np.dtype([("count", np.uint64), ("kind", np.uint16)])
ENCODED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
           "share_score double, entries binary")
RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


class Model(NamedTuple):
    """``words``: sorted hashes of the words with vectors of their own, and ``places``, their entries.

    A group's entries start at ``starts``: one for all its other words, then its own words. The
    groups themselves follow the last entry in ``share``, ``target`` and ``bias``. ``share`` is the
    logarithm of an entry's frequency in its group, or of a group's among all. Contexts are entries,
    then the start of a text, then a word never seen in training.
    """

    words: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    share: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    context: np.ndarray
    position: np.ndarray

    def entries(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        entries = self.starts[groups]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            entries = np.where(self.words[at] == hashes, self.places[at], entries)
        return entries

    def predicted(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The vector that two preceding words predict."""
        return self.context[before] * self.position[0] + self.context[last] * self.position[1]

    def choices(self, entries: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """For rising entries, each choice made: (tokens, what there is to choose from, what is chosen)."""
        size = self.starts[-1]
        groups = np.searchsorted(self.starts, entries, "right") - 1
        yield slice(0, len(entries)), slice(size, len(self.bias)), groups
        cuts = np.searchsorted(entries, self.starts)
        for g in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.starts) > 1)).tolist():
            tokens = slice(cuts[g], cuts[g + 1])
            yield tokens, slice(self.starts[g], self.starts[g + 1]), entries[tokens] - self.starts[g]

    def log_probabilities(self, before: np.ndarray, last: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The natural logarithm of each entry's probability after two others.

        A score is a part from each of the two, so its exponential is a product. Each part is worked
        out once for every distinct context, and a sum of exponentials is then an inner product.
        """
        order = np.argsort(entries, kind="stable")
        logs, places = np.zeros(len(order)), np.zeros(len(self.context), np.int64)
        contexts_ = before[order], last[order]
        for tokens, among, chosen in self.choices(entries[order]):
            factors = []
            for ids, position, bias in zip(contexts_, self.position, (self.bias[among], 0), strict=True):
                distinct, place = _distinct(ids[tokens], places)
                scores = (self.context[distinct] * position) @ self.target[among].T + bias
                scores -= scores.max(axis=1, keepdims=True, initial=NEVER)
                logs[tokens] += scores[place, chosen]
                factors.append((np.exp(scores), place))
            (a, i), (b, j) = factors
            for at in range(0, len(chosen), 1 << 12):
                part = slice(at, at + (1 << 12))
                logs[tokens][part] -= np.log(np.einsum("ij,ij->i", a[i[part]], b[j[part]]))
        out = np.empty(len(order))
        out[order] = logs
        return out


def _distinct(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers, and where each one stands among them; ``places`` is room for every number."""
    at = np.arange(len(ids))
    places[ids] = at
    distinct = ids[places[ids] == at]
    places[distinct] = at[:len(distinct)]
    return distinct, places[ids]


def held_out(ids: list[int | None]) -> np.ndarray:
    """Documents that no count and no training step sees; those without an id are among them."""
    return np.array([i is None or crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids], bool)


def text_tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by an end, and tokens per text."""
    words = batch_words(texts, lower=True)
    return np.insert(words.hashes, np.cumsum(words.counts), END), words.counts + 1


def contexts(entries: np.ndarray, counts: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries of the two tokens before each one; ``start`` before a text's first."""
    first = np.cumsum(counts) - counts
    last = np.concatenate([[start], entries[:-1]])[:len(entries)]
    last[first] = start
    before = np.concatenate([[start], last[:-1]])[:len(entries)]
    before[first] = start
    return before, last


def company(hashes: np.ndarray, sizes: np.ndarray, place: np.ndarray, learns: np.ndarray) -> np.ndarray:
    """For each distinct word, how often it occurs in texts to learn from, and its mean company there.

    A word shows ``TRAITS`` bits of its hash. Eight running sums share a number: the difference of
    two is right in each byte, as no window holds 256 words.
    """
    n, ends = int(place.max(initial=-1)) + 1, np.cumsum(sizes)
    at, owner = np.arange(len(hashes)), owners(sizes)
    low = np.maximum(at - REACH, (ends - sizes)[owner])
    high = np.minimum(at + REACH + 1, ends[owner])
    use = learns[owner]
    low, high, used = low[use], high[use], place[use]
    near = np.bincount(used, weights=high - low - 1, minlength=n)
    found = np.zeros(n, ASKED)
    found["count"] = np.bincount(used, minlength=n)
    for k in range(TRAITS // 8):
        bits = (hashes >> np.uint64(k)) & np.uint64(0x0101010101010101)
        sums = np.append(np.uint64(0), np.cumsum(bits))
        around = (sums[high] - sums[low] - bits[use]).view(np.uint8).reshape(-1, 8)
        for i in range(8):
            share = np.bincount(used, weights=around[:, i], minlength=n) / np.maximum(near, 1)
            found["company"][:, 8 * k + i] = np.rint(255 * share)
    return found


def nearest(company: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The center closest to each row."""
    half = (centers ** 2).sum(axis=1) / 2
    found = [np.argmax(company[i:i + (1 << 14)] @ centers.T - half, axis=1) for i in range(0, len(company), 1 << 14)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def centers_of(rows: np.ndarray, weight: np.ndarray, number: int, turns: int = 10) -> np.ndarray:
    """Centers of so many groups of weighted rows."""
    rows, weight, random = rows[weight > 0], weight[weight > 0], np.random.default_rng(3)
    if not len(rows):
        return np.zeros((number, TRAITS), np.float32)
    centers = rows[random.choice(len(rows), number, p=weight / weight.sum())]
    for _ in range(turns):
        own = nearest(rows, centers)
        total = np.bincount(own, weights=weight, minlength=number)
        sums = np.stack([np.bincount(own, weights=weight * r, minlength=number) for r in rows.T], axis=1)
        centers = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centers).astype(np.float32)
    return centers


def _word_totals(hashes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct hashes, the place of each entry among them, and their counts and mean company."""
    distinct, place = np.unique(hashes, return_inverse=True)
    counts = np.bincount(place, weights=numbers["count"])
    mean = np.stack([np.bincount(place, weights=numbers["count"] * t.astype(float)) for t in numbers["company"].T], axis=1)
    return distinct, place, counts, (mean / np.maximum(counts, 1)[:, None]).astype(np.float32)


def _counts_and_kinds(hashes: np.ndarray, _: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each entry of a slice, how often its word occurs in all texts to learn from, and the word's kind."""
    distinct, place, counts, mean = _word_totals(hashes, numbers)
    total = np.zeros(len(distinct), ANSWERED)
    total["count"] = counts
    total["kind"] = nearest(mean, centers_of(mean, np.sqrt(counts), KINDS, turns=3))
    return total[place]


def _kind_report(hashes: np.ndarray, numbers: np.ndarray, replies: np.ndarray) -> dict:
    """Words, tokens, weight and mean company of each kind in a slice, and the slice's most frequent words."""
    distinct, place, counts, mean = _word_totals(hashes, numbers)
    kinds = np.zeros(len(distinct), np.int64)
    kinds[place] = replies["kind"]
    known = counts > 0
    distinct, counts, mean, kinds = distinct[known].view(np.int64), counts[known].astype(np.int64), mean[known], kinds[known]
    weight = np.sqrt(counts)
    total = np.bincount(kinds, weights=weight, minlength=KINDS)
    sums = np.stack([np.bincount(kinds, weights=weight * t, minlength=KINDS) for t in mean.T], axis=1)
    top = np.lexsort((distinct, -counts))[:own_words(len(distinct))]
    return {"tokens": np.bincount(kinds, weights=counts, minlength=KINDS).astype(np.int64).tolist(),
            "distinct": np.bincount(kinds, minlength=KINDS).tolist(), "weight": total.tolist(),
            "company": (sums / np.maximum(total, 1)[:, None]).astype(np.float32).tobytes(),
            "top": [{"hash": h, "count": c, "kind": k} for h, c, k in zip(
                distinct[top].tolist(), counts[top].tolist(), kinds[top].tolist(), strict=True)]}


_WORD = pa.struct([("hash", pa.int64()), ("count", pa.int64()), ("kind", pa.int64())])
KIND_REPORT = Report(
    pa.struct([("tokens", pa.list_(pa.int64())), ("distinct", pa.list_(pa.int64())), ("weight", pa.list_(pa.float64())),
               ("company", pa.binary()), ("top", pa.list_(_WORD))]),
    "struct<tokens: array<bigint>, distinct: array<bigint>, weight: array<double>, company: binary, "
    "top: array<struct<hash: bigint, count: bigint, kind: bigint>>>", _kind_report)


def _word_groups(replies: DataFrame, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each kind of each slice, and the tokens and distinct words of each group.

    Similar kinds form a group, so every word of every text to learn from has its weight in them.
    The planning process holds ``KINDS`` short rows for each slice, about a thousandth of the text.
    """
    found = (replies.where("report is not null").select("slice", "report.tokens", "report.distinct", "report.weight",
                                                        "report.company").toArrow().sort_by("slice"))
    numbers = {c: np.array(found[c].to_pylist(), float).reshape(-1) for c in ("tokens", "distinct", "weight")}
    rows = np.frombuffer(b"".join(found["company"].to_pylist()), np.float32).reshape(-1, TRAITS)
    number = ceil(GROUPS * slices ** 0.25)
    own = nearest(rows, centers_of(rows, numbers["weight"], number))
    groups = np.zeros((slices, KINDS), np.int64)
    groups[found["slice"].to_numpy()] = own.reshape(-1, KINDS)
    return groups, *(np.bincount(own, weights=numbers[c], minlength=number).astype(np.int64) for c in ("tokens", "distinct"))


def own_words(distinct: int) -> int:
    """How many words get vectors of their own."""
    return max(LEAST_OWN, ceil(OWN_WORDS * distinct ** 0.5))


def new_model(words: np.ndarray, counts: np.ndarray, groups: np.ndarray, others: np.ndarray) -> Model:
    """A model that knows only frequencies: of its own words, and of the ``others`` of each group.

    Frequent words keep much the same company, so where a group has too many own words, the less
    frequent of them form further groups.
    """
    order = np.lexsort((-counts, groups))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    layer, most = rank // (ceil(len(words) ** 0.5) or 1), len(others)
    further, number = np.unique(groups[layer > 0] + most * layer[layer > 0], return_inverse=True)
    groups = groups.copy()
    groups[layer > 0] = most + number
    others = np.append(others, np.zeros(len(further), np.int64))
    every = np.concatenate([np.arange(len(others)), groups])
    order = np.argsort(every, kind="stable")
    starts = np.searchsorted(every[order], np.arange(len(others) + 1))
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    tokens = np.concatenate([others, counts])[order].astype(float)
    groups = np.add.reduceat(tokens, starts[:-1])
    tokens[starts[:-1][groups == 0]] = 1
    odds = np.concatenate([tokens / np.repeat(np.maximum(groups, 1), np.diff(starts)), groups / max(groups.sum(), 1)])
    share = np.log(odds, out=np.full(len(odds), NEVER), where=odds > 0).astype(np.float32)
    by_hash, random = np.argsort(words), np.random.default_rng(1)
    return Model(words[by_hash], places[len(others):][by_hash], starts, share,
                 np.zeros((len(share), WIDTH), np.float32), share.copy(),
                 random.normal(0, 0.3, (len(order) + 2, WIDTH)).astype(np.float32), np.ones((2, WIDTH), np.float32))


def _row_sums(rows: np.ndarray, columns: Iterable[np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct row numbers, and for each the sums of its values in all columns."""
    distinct, place = _distinct(rows, places)
    return distinct, np.stack([np.bincount(place, weights=c) for c in columns], axis=1).astype(np.float32)


def train(model: Model, seen: list[np.ndarray], before: np.ndarray, last: np.ndarray, entries: np.ndarray,
          random: np.random.Generator) -> None:
    """One pass of noise-contrastive steps, in place; ``seen`` holds the squares of earlier steps.

    Each token's group is told from those of other tokens, which come in random order, and its entry
    from entries of its group drawn by frequency. Where the model is right, an entry's score is the
    logarithm of its probability.
    """
    size, groups = model.starts[-1], len(model.starts) - 1
    group_of = np.repeat(np.arange(groups), np.diff(model.starts))
    drawn = np.cumsum(np.exp(model.share[:size], dtype=float))  # each group's entries fill a unit
    places, order = np.zeros(len(model.share) + len(model.context), np.int64), random.permutation(len(entries))
    for at in range(0, len(order), MINIBATCH):
        rows = order[at:at + MINIBATCH]
        b, last_, group = before[rows], last[rows], group_of[entries[rows]]
        noise = np.searchsorted(drawn, group[:, None] + random.random((len(rows), NOISE)), "right")
        shown = np.column_stack([size + group, entries[rows], *(size + np.roll(group, k + 1) for k in range(NOISE)),
                                 np.minimum(noise, size - 1)])

        guess, target = model.predicted(b, last_), model.target[shown]
        odds = np.einsum("nd,nkd->nk", guess, target) + model.bias[shown] - model.share[shown] - np.float32(np.log(NOISE))
        wrong = -1 / (1 + np.exp(-odds))
        wrong[:, :2] += 1
        back = np.einsum("nk,nkd->nd", wrong, target)
        told, step = _row_sums(shown.ravel(), ((wrong * g[:, None]).ravel() for g in (*guess.T, np.ones(1, np.float32))), places)
        touched, context = _row_sums(np.concatenate([b, last_]), (np.outer(p, g).ravel() for p, g in zip(model.position.T, back.T)), places)
        position = np.stack([(back * model.context[b]).sum(axis=0), (back * model.context[last_]).sum(axis=0)])
        for part, total, where, change in zip(model[4:], seen, (told, told, touched, slice(None)),
                                              (step[:, :-1], step[:, -1], context, position), strict=True):
            total[where] += change * change
            part[where] += RATE * change / np.sqrt(total[where])


def _learner(start: Model, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Trains a copy of the parameters on rows with ``entries``; one row tells them and the tokens seen."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = Model(*start[:4], *(p.copy() for p in start[4:])), 0
        seen = [np.ones(p.shape, np.float32) for p in own[4:]]
        for column in (batch["entries"][p] for batch in batches for p in parts(batch["entries"])):
            entries, sizes = _entries(column)
            train(own, seen, *contexts(entries, sizes, start.starts[-1]), entries, np.random.default_rng([turn, tokens]))
            tokens += len(entries)
        flat = np.concatenate([p.ravel() for p in own[4:]])
        yield pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([flat], pa.list_(pa.float32()))],
                                         ["tokens", "parameters"])

    return learn


def _fit(encoded: DataFrame, model: Model, copies: int) -> Model:
    """Train on every document outside the held-out fold, a part of them in each round.

    In a round each copy of the parameters learns from the documents that hash to it, in order of
    their ids; the copies' average, weighted by tokens, starts the next round. So the result does
    not depend on how the documents are partitioned.
    """
    learning = encoded.where("not held_out").select("doc_id", "entries", F.pmod(
        F.xxhash64("doc_id", "entries"), F.lit(copies)).alias("copy"))
    for turn in range(ROUNDS):
        share = (learning.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(ROUNDS)) == turn)
                 .repartition("copy").sortWithinPartitions("copy", "doc_id", "entries"))
        trained = share.groupBy("copy").applyInArrow(_learner(model, turn), "tokens bigint, parameters array<float>")
        mean = (trained.select("tokens", F.posexplode("parameters")).groupBy("pos")
                .agg((F.sum(F.col("col") * F.col("tokens")) / F.sum("tokens")).alias("mean")).orderBy("pos").toPandas())
        if len(mean):
            flat, at, averaged = mean["mean"].to_numpy(np.float32), 0, []
            for p in model[4:]:
                averaged.append(flat[at:at + p.size].reshape(p.shape))
                at += p.size
            model = Model(*model[:4], *averaged)
    # A word never seen stands for the rare ones.
    model.context[-1] = model.context[model.starts[:-1]].mean(axis=0)
    return model


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Entries of all texts, and how many each has."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.int32), np.array([len(t) // 4 for t in texts], np.int64)


def score_documents(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are the words, A-Z lower-cased, and an end. ``base_score`` is the log10 probability
    under add-one word frequencies of the training documents. ``score`` is the model's: the two
    preceding words give the probability of each group of words, then that of each frequent word
    in the group and of its others together; among those a word has its add-one share. A word
    never seen in training has the same probability in both scores.

    A NULL or empty text is a single end. Documents without an id are held out. Repeated rows
    count as often as they occur. Without training documents all words are unknown and both
    scores are 0. Ids must be whole numbers.
    """
    blocks, slices = document_blocks(docs, text=text, doc_id=doc_id)

    def ask(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, sizes = text_tokens(rows["text"])
        distinct, place = np.unique(hashes, return_inverse=True)
        return distinct, company(hashes, sizes, place, ~held_out(rows["doc_id"].to_pylist()))

    replies = shared_table(look_up(blocks, slices, ask, _counts_and_kinds, ASKED, ANSWERED, KIND_REPORT), "word-counts")
    group_of, group_tokens, group_words = _word_groups(replies, slices)
    tokens, distinct = int(group_tokens.sum()), int(group_words.sum())
    top = (replies.select("slice", F.inline("report.top")).orderBy(F.desc("count"), "hash").limit(own_words(distinct))
           .toPandas().astype("int64"))
    counts, groups = top["count"].to_numpy(), group_of[top["slice"], top["kind"]]
    others = group_tokens - np.bincount(groups, weights=counts, minlength=len(group_tokens)).astype(np.int64)
    members = group_words - np.bincount(groups, minlength=len(group_words))
    model = new_model(top["hash"].to_numpy().view(np.uint64), counts, groups, others)
    unseen = model.starts[-1] + 1

    def encode(rows: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, sizes = text_tokens(rows["text"])
        words, place = np.unique(hashes, return_inverse=True)
        reply = all_replies(answers, ANSWERED)
        count = reply["count"].astype(np.int64)
        group = group_of[owners(np.diff(cut_slices(words, slices))), reply["kind"]]
        entries = np.where(count > 0, model.entries(words, group), unseen).astype(np.int32)
        base = np.log10((count + 1) / (tokens + distinct + 1))
        shared = (count > 0) & (entries == model.starts[group])
        share = np.where(count > 0, np.log10((tokens + distinct) / (tokens + distinct + 1) or 1), base)
        share[shared] += np.log10((count[shared] + 1) / (others + members)[group[shared]])
        owner, ends, found = owners(sizes), np.cumsum(sizes), entries[place]
        add = lambda x: pa.array(np.bincount(owner, weights=x[place], minlength=len(sizes)))
        return pa.table({
            "doc_id": rows["doc_id"].cast(pa.int64()), "held_out": pa.array(held_out(rows["doc_id"].to_pylist())),
            "n_tokens": pa.array(sizes, pa.int64()), "n_known": add(count > 0).cast(pa.int64()),
            "base_score": add(base), "share_score": add(share),
            "entries": pa.array([found[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())})

    encoded = shared_table(blocks.groupBy("_block").cogroup(replies.groupBy("_block")).applyInArrow(encode, ENCODED),
                           "word-entries")
    model = _fit(encoded, model, ceil(COPIES * slices ** 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[p] for whole in batches for p in parts(whole["entries"])):
            entries, sizes = _entries(batch["entries"])
            before, last = contexts(entries, sizes, model.starts[-1])
            logs, known = np.zeros(len(entries)), np.flatnonzero(entries != unseen)
            logs[known] = model.log_probabilities(before[known], last[known], entries[known]) / np.log(10)
            total = np.bincount(owners(sizes), weights=logs, minlength=len(sizes)) + batch["share_score"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known")),
                 pa.array(np.full(len(sizes), tokens), pa.int64()), batch["base_score"], pa.array(total)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return encoded.mapInArrow(score, RESULT)

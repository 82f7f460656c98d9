"""Contexts of preceding words for a language model, counted over groups of texts one length at a time.

A context of k words is looked at if it was seen at least `LEAST` times, and if the last k - 1 of its words
are a context that was kept. It is kept if it predicts the words after it better than the shorter one
does: each occurrence is predicted from all others, so that chance can't make it look good.

A group of texts sends each context with the distinct words after it (its followers) to the context's bucket,
which adds up all groups' counts and answers in the order in which it was asked. A context with very
many occurrences is dealt over several buckets by follower. Followers are known by 32 bits, which tells those of
one context apart, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from netkpi.llm.words import all_restored, mixed, ranked, ranked_by_number, sorted_places, squeezed

#: Occurrences from which on a context is looked at.
LEAST = 8
#: Nats by which a context must describe the words after it better than the shorter context does, in all.
DIVERGENCE = 3.0
#: What each follower's count is lowered by; the shorter context deals this out.
DISCOUNT = 0.75
#: Occurrences of a context that one bucket takes.
SPLIT = 1 << 20
#: Asked of every bucket of a dealt-out context, so that all of them tell their share of its totals.
NOBODY = 0xFFFFFFFF

SENT = "bucket int, part long, nodes binary, sizes binary, followers binary, counts binary, chances binary"
TOLD = "part long, bucket int, counts binary, totals binary"


@dataclass
class Asked:
    """What a group asks about one length of contexts, in the order of its buckets.

    A node is a context, or a bucket's share of one. Entries are pairs of node and follower.
    """

    live: np.ndarray
    entry: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    followers: np.ndarray
    first: np.ndarray
    context: np.ndarray
    node_context: np.ndarray


def gains(totals: np.ndarray) -> np.ndarray:
    """Nats by which whole contexts describe their followers better than shorter ones do, from a row of totals for each."""
    seen, followers, once, told = totals.T
    size = np.maximum(seen, 1)
    return told - (seen - once) * np.log(size) + once * np.log(np.maximum(DISCOUNT * followers, 1e-9) / size)


class Reader:
    """The tokens of a group of texts, each with its chance in the longest context known so far.

    rows: the first token of each text (and the end); words: a hash of each token; seen: how often it occurs in
    the texts to learn from; chance: its probability without context.
    """

    def __init__(self, rows: np.ndarray, words: np.ndarray, seen: np.ndarray, chance: np.ndarray) -> None:
        self.words, self.chance = words, chance.copy()
        self.follower = (words >> np.uint64(32)).astype(np.uint32)
        self.follower[self.follower == NOBODY] = 0
        found, self.place = ranked(words)
        self.n_words = len(found)
        self.starts = np.zeros(len(words) + 1, bool)
        self.starts[rows] = True
        self.context, self.size = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
        self.kept = np.ones(len(words), bool)
        self.number = np.zeros(len(words), np.int64)
        self._move(seen, self.place)

    def _move(self, seen: np.ndarray, pairs: np.ndarray) -> None:
        """Lengthen the contexts by one word; `seen` tells how often each token followed its context, `pairs` numbers both together."""
        longer = mixed(self.context * np.uint64(3) + self.words)
        self.context[1:], self.size[1:] = longer[:-1], seen[:-1]
        self.number[1:] = pairs[:-1]
        self.size[self.starts[:-1]] = 0

    def ask(self) -> Asked:
        live = np.flatnonzero(self.kept & (self.size >= LEAST))
        follower, place = self.follower[live], self.place[live]
        shares = self.size[live] // SPLIT + 1
        share, context = follower % shares, self.context[live]
        split = np.flatnonzero(shares > 1)
        _, once = np.unique(context[split], return_index=True)
        split = split[once]
        total = shares[split]
        every = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
        context = np.concatenate([context, np.repeat(context[split], total)])
        follower = np.concatenate([follower, np.full(len(every), NOBODY, np.uint32)])
        place = np.concatenate([place, np.full(len(every), self.n_words)])
        node = mixed(context + np.concatenate([share, every]).astype(np.uint64))
        # Unless contexts are dealt out, each has one node.
        rank = ranked(node)[1] if len(split) else ranked_by_number(node, self.number[live])
        order = sorted_places(rank, place)
        node, follower, place = node[order], follower[order], place[order]
        new_node = np.diff(node, prepend=~node[:1]) != 0
        new = new_node | (np.diff(place, prepend=place[:1]) != 0)
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        at = np.flatnonzero(new)
        heads = np.flatnonzero(new_node)
        node_context = ranked(context[order[heads]])[1] if len(split) else np.arange(len(heads))
        node_of = np.empty(len(order), np.int64)
        node_of[order] = np.cumsum(new_node) - 1
        sizes = np.diff(np.cumsum(new)[heads] - 1, append=len(at))
        first = np.minimum(order[at], len(live) - 1) if len(at) else at
        return Asked(live, entry[: len(live)], node[heads], sizes, follower[at], first, node_context[node_of[: len(live)]], node_context)

    def listen(self, asked: Asked, counts: np.ndarray, totals: np.ndarray) -> None:
        """Take in what the buckets tell: each entry's count, and each node's totals as `count_followers` returns them."""
        whole = np.stack([np.bincount(asked.node_context, t) for t in totals.T], axis=1) if len(totals) else totals
        seen, followers = whole.T[:2]
        size = np.maximum(seen, 1)
        good = ((seen >= LEAST) & (gains(whole) >= DIVERGENCE))[asked.context]
        self.kept[:] = False
        self.kept[asked.live] = good
        at, own = asked.live[good], asked.context[good]
        count = counts[asked.entry]
        left = np.maximum(count[good] - DISCOUNT, 0)
        self.chance[at] = (left + DISCOUNT * followers[own] * self.chance[at]) / size[own]
        after, pairs = np.zeros(len(self.words), np.int64), np.zeros(len(self.words), np.int64)
        after[asked.live], pairs[asked.live] = count, asked.entry
        self._move(after, pairs)


def messages(part: int, reader: Reader, learnt: np.ndarray, buckets: int) -> pa.Table:
    """A group's questions, one row per bucket; `learnt` marks the tokens to count."""
    asked = reader.ask()
    counts = np.bincount(asked.entry, learnt[asked.live], minlength=len(asked.followers)).astype(np.uint32)
    chances = np.log(reader.chance[asked.live[asked.first]]).astype(np.float32) if len(asked.live) else np.zeros(0, np.float32)
    ends = np.concatenate([[0], np.cumsum(asked.sizes)])
    # Nodes are in ascending order, and so are their buckets.
    bucket = ((asked.nodes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    numbers, begins = np.unique(bucket, return_index=True)
    rows = []
    for number, a, b in zip(numbers, begins, [*begins[1:], len(bucket)]):
        own = slice(ends[a], ends[b])
        values = {
            "nodes": asked.nodes[a:b],
            "sizes": asked.sizes[a:b].astype(np.uint32),
            "followers": asked.followers[own],
            "counts": counts[own],
            "chances": chances[own].astype(np.float16),
        }
        rows.append({"bucket": int(number), "part": part} | {name: squeezed(column) for name, column in values.items()})
    kinds = [("bucket", pa.int32()), ("part", pa.int64()), *((n, pa.binary()) for n in ("nodes", "sizes", "followers", "counts", "chances"))]
    return pa.Table.from_pylist(rows, pa.schema(kinds))


def count_followers(sent: pa.Table) -> pa.Table:
    """Add up a bucket's counts and answer each group.

    Per node: occurrences, followers, followers seen once, and the gain over the shorter context from all others,
    up to terms that need the whole context's totals. Of a whole context that isn't kept, all totals are 0, and the
    gain of one that is kept is rounded up: neither changes what groups make of the answer, which so takes less space.
    """
    nodes, heads = all_restored(sent.column("nodes"), np.uint64)
    followers, entries = all_restored(sent.column("followers"), np.uint32)
    sizes, asked = (all_restored(sent.column(name), np.uint32)[0] for name in ("sizes", "counts"))
    chances = all_restored(sent.column("chances"), np.float16)[0]
    names, node = ranked(nodes)
    of = np.repeat(node, sizes)
    order = sorted_places(of, followers)
    new = (np.diff(of[order], prepend=-1) != 0) | (np.diff(followers[order].astype(np.int64), prepend=-1) != 0)
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    at = order[new]
    total = np.bincount(entry, asked, minlength=len(at))
    often = total > 1
    told = np.where(often, total * (np.log(np.where(often, total - 1 - DISCOUNT, 1)) - chances[at]), 0)
    kinds = [total, total > 0, total == 1, told]
    totals = np.stack([np.bincount(of[at], values, minlength=len(names)) for values in kinds], axis=1)
    whole = np.bincount(of[at], followers[at] == NOBODY, minlength=len(names)) == 0
    good = (totals[:, 0] >= LEAST) & (gains(totals) >= DIVERGENCE)
    totals[whole & good, 3] = np.ceil(totals[whole & good, 3])
    totals[whole & ~good] = 0
    totals, counts = totals[node], total[entry].astype(np.uint32)
    return pa.table(
        {
            "part": sent.column("part"),
            "bucket": sent.column("bucket"),
            "counts": pa.array([squeezed(counts[a:b]) for a, b in zip(entries, entries[1:])], pa.binary()),
            "totals": pa.array([squeezed(totals[a:b].astype(np.float32).ravel()) for a, b in zip(heads, heads[1:])], pa.binary()),
        }
    )


def hear(reader: Reader, told: pa.Table) -> None:
    """Pass a group the answers of all buckets to its last questions."""
    told = told.sort_by("bucket")
    counts = all_restored(told.column("counts"), np.uint32)[0].astype(np.int64)
    totals = all_restored(told.column("totals"), np.float32)[0].reshape(-1, 4).astype(np.float64)
    reader.listen(reader.ask(), counts, totals)

"""One likely sender for each receiver, so that all signs together fit best."""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_matching(pairs: list[tuple[int, int, int]]) -> dict[int, int]:
    """Givers by receiver with the greatest sum of weights; nobody is in two pairs.

    ``pairs`` are (receiver, giver, weight).  Receivers are placed one by
    one, each along the cheapest path of changes to earlier choices;
    ``discount`` and ``price`` keep all costs along a path at zero or above.
    A receiver may also stay alone, which costs nothing.
    """
    choices: dict[int, list[tuple[tuple, int]]] = {}
    for receiver, giver, weight in pairs:
        choices.setdefault(receiver, [((1, receiver), 0)]).append(((0, giver), -weight))
    taken: dict[tuple, int] = {}
    has: dict[int, tuple] = {}
    price: dict[tuple, int] = {}
    discount: dict[int, int] = {}
    for start in choices:
        discount[start] = min(cost - price.get(g, 0) for g, cost in choices[start])
        far, back, settled, heap = {}, {}, {}, []
        receiver, at = start, 0
        while True:
            for giver, cost in choices[receiver]:
                d = at + cost - discount[receiver] - price.get(giver, 0)
                if giver not in settled and d < far.get(giver, d + 1):
                    far[giver], back[giver] = d, receiver
                    heapq.heappush(heap, (d, giver))
            at, giver = heapq.heappop(heap)
            while giver in settled:
                at, giver = heapq.heappop(heap)
            settled[giver] = at
            if giver not in taken:
                break
            receiver = taken[giver]
        discount[start] += at
        for g, d in settled.items():
            if g in taken:
                discount[taken[g]] += at - d
                price[g] = price.get(g, 0) - (at - d)
        while True:  # every receiver on the path hands on the giver it had
            receiver = back[giver]
            giver_before = has.get(receiver)
            taken[giver], has[receiver] = receiver, giver
            if receiver == start:
                break
            giver = giver_before
    return {receiver: giver for (alone, giver), receiver in taken.items() if not alone}


def match_senders(signs: DataFrame) -> DataFrame:
    """The pairs of :func:`tapline.operators.signs.sender_signs` chosen in
    each round, with their number of signs.

    Rounds are matched one by one; a round has a row per pair of members
    with a sign, so its size follows its members and not their posts.
    """
    pairs = signs.select("thread_name", "user_id", "candidate_id", (F.col("hints") + F.col("quotes") + F.col("likes")).alias("signs"))

    def match(round_: pd.DataFrame) -> pd.DataFrame:
        chosen = best_matching(list(zip(round_["user_id"].tolist(), round_["candidate_id"].tolist(), round_["signs"].tolist())))
        return round_[round_["candidate_id"] == round_["user_id"].map(chosen)]

    return pairs.groupBy("thread_name").applyInPandas(match, "thread_name string, user_id long, candidate_id long, signs long")

"""Pack documents of known length into bins of one capacity, by swaps that empty bins.

Every document first goes to the fullest bin it fits into, longest documents first.
Then a local search trades documents between bins that aren't full: it moves one over,
or exchanges one for one or one for two, always so that the sum of squared fills rises.
Full bins get fuller and the emptiest one runs dry.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class _Bin:
    """Documents by length, with the lengths present, and the sums of any two, as bits of a number."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[int]] = {}
        self.fill = 0

    def add(self, document: int, length: int) -> None:
        self.by_length.setdefault(length, []).append(document)
        self.fill += length

    def take(self, length: int) -> int:
        held = self.by_length[length]
        document = held.pop()
        if not held:
            del self.by_length[length]
        self.fill -= length
        return document

    def choices(self) -> tuple[int, dict[int, tuple[int, ...]]]:
        """Lengths that one or two documents add up to, as bits and with the documents' own lengths."""
        lengths = sorted(self.by_length)
        made = {a + b: (a, b) for i, a in enumerate(lengths) for b in lengths[i if len(self.by_length[a]) > 1 else i + 1 :]}
        made.update({a: (a,) for a in lengths})
        return sum(1 << total for total in made), made


def _trade(full: _Bin, spare: _Bin, capacity: int) -> bool:
    """Make the exchange that fills ``full`` most, the one that has no less in it; False if none fits."""
    room, best = capacity - full.fill, (0, (), ())
    bits, offers = spare.choices()
    given = {0: (), **{a: (a,) for a in full.by_length}}
    if len(full.by_length) < 100:  # two for one too; with more lengths than that, single ones fit well enough
        given = {**full.choices()[1], **given}
    for out, own in given.items():
        # The longest offer that is longer than what goes, by no more than the room that is left.
        fitting = bits >> (out + 1) & ((1 << room) - 1)
        gain = fitting.bit_length()
        if gain > best[0] and (len(own) < 2 or len(offers[out + gain]) == 1):
            best = (gain, own, offers[out + gain])
    gain, own, theirs = best
    if not gain:
        return False
    back = [(full.take(a), a) for a in own]
    for a in theirs:
        full.add(spare.take(a), a)
    for document, a in back:
        spare.add(document, a)
    return True


def _emptied(underfull: list[_Bin], capacity: int, rounds: int = 10, partners: int = 20) -> list[_Bin]:
    """The bins that are left after trades that fill the fuller of two bins from the emptier.

    In each round every bin, the fullest first, trades with up to ``partners`` of the emptiest ones.  The search
    ends when no trade is left or after ``rounds``; what room there is has then gathered in few bins.
    """
    done: list[_Bin] = []
    for _ in range(rounds):
        underfull.sort(key=lambda b: -b.fill)
        traded = False
        for i, full in enumerate(underfull):
            for spare in underfull[: max(i, len(underfull) - 1 - partners) : -1]:
                while 0 < spare.fill <= full.fill < capacity and _trade(full, spare, capacity):
                    traded = True
        done += [b for b in underfull if b.fill == capacity]
        underfull = [b for b in underfull if 0 < b.fill < capacity]
        if not traded:
            break
    return done + underfull


def pack(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of every document, and the fill of every bin.  Lengths lie between 1 and ``capacity``."""
    lengths = np.asarray(lengths, np.int64)
    open_, rooms = {}, 0  # bins by the room that is left, and those rooms as bits
    closed: list[_Bin] = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[document])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = open_[room].pop()
            if not open_[room]:
                rooms &= ~(1 << room)
        else:
            room, bin_ = capacity, _Bin()
        bin_.add(document, length)
        if room == length:
            closed.append(bin_)
        else:
            open_.setdefault(room - length, []).append(bin_)
            rooms |= 1 << (room - length)

    closed += _emptied([b for room in sorted(open_) for b in open_[room]], capacity)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, bin_ in enumerate(closed):
        at = 0
        for length, held in bin_.by_length.items():
            for document in held:
                bins[document], offsets[document] = number, at
                at += length
    return bins, offsets, np.array([b.fill for b in closed], np.int64)

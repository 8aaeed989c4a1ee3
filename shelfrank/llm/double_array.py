"""A double-array trie over sequences of small integers.

The child of node s by label c is the slot ``base[s] + c``, and it exists if
``check`` of that slot is s.  Two flat arrays thus hold the whole trie, and a
step down is one addition and one comparison.
"""

from __future__ import annotations

FREE = -1
# Starting places tried for a node's children before they go behind everything packed so far.
TRIES = 32


class DoubleArrayTrie:
    """Built from sorted sequences, which may repeat; slot 0 is the root.

    ``order`` has (slot, depth, first sequence, end of sequences) for every node,
    each before its children.
    """

    def __init__(self, sequences: list[tuple[int, ...]]) -> None:
        self.base, self.check, self.lowest = [0], [0], 1
        self.order: list[tuple[int, int, int, int]] = []
        open_nodes = [(0, 0, 0, len(sequences))]
        while open_nodes:
            node, depth, low, high = found = open_nodes.pop()
            self.order.append(found)
            while low < high and len(sequences[low]) == depth:
                low += 1
            starts, labels = [], []
            for i in range(low, high):
                label = sequences[i][depth]
                if not labels or labels[-1] != label:
                    starts.append(i)
                    labels.append(label)
            if labels:
                self.base[node] = base = self._place(labels)
                for label, start, end in zip(labels, starts, [*starts[1:], high]):
                    self.check[base + label] = node
                    open_nodes.append((base + label, depth + 1, start, end))

    def _place(self, labels: list[int]) -> int:
        """A base that puts all labels on free slots; the arrays grow to hold them."""
        check, slot = self.check, self.lowest
        while slot < len(check) and check[slot] != FREE:
            slot += 1
        self.lowest = slot
        for _ in range(TRIES):
            base = slot - labels[0]
            if all(base + c >= len(check) or check[base + c] == FREE for c in labels):
                break
            slot += 1
        else:
            base = len(check) - labels[0]
        more = base + labels[-1] + 1 - len(check)
        if more > 0:
            check.extend([FREE] * more)
            self.base.extend([0] * more)
        return base

    def child(self, node: int, label: int) -> int | None:
        slot = self.base[node] + label
        return slot if 0 < slot < len(self.check) and self.check[slot] == node else None

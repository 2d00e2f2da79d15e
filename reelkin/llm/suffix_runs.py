"""Merge sorted suffix runs from different shards by binary search and find duplicate spans in the result.

Each run entry holds a suffix truncated to one window (``ahead``), the preceding bytes in reverse order
(``behind``), the number of bytes of each that lie within the document, and the document ID and byte offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.llm.text_arrays import Texts, is_group_start, in_duplicate_group

SPAN_DTYPE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])

# For runs shorter than this, the setup overhead exceeds the cost of the merge itself.
_SHORT_RUN = 32


def make_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(doc_ids), SPAN_DTYPE)
    spans["doc"], spans["start"], spans["end"] = doc_ids, starts, ends
    return spans


class SuffixRuns:
    """Suffix run operations for a fixed ``window`` length. Suffixes start at anchors one third of that length."""

    def __init__(self, window: int) -> None:
        if window < 3:
            raise ValueError("a window needs at least three bytes")
        self.window, self.anchor = window, window // 3
        self.reach = window - self.anchor
        context = [
            ("ahead", f"S{window}"),
            ("behind", f"S{self.reach}"),
            ("room_ahead", "<i4"),
            ("room_behind", "<i4"),
        ]
        self.fields = np.dtype([*context, ("doc", "<i8"), ("place", "<i4")])
        self._context_bytes = np.dtype(context).itemsize
        # Move entries as opaque records, which numpy copies much faster than field by field.
        self.record = np.dtype((np.void, self.fields.itemsize))

    def entries(
        self, texts: Texts, doc_ids: np.ndarray, positions: np.ndarray, alone: bool
    ) -> np.ndarray:
        """Build entries for byte positions in ``texts``. If ``alone``, each entry covers only its own window."""
        if not len(positions):
            return np.empty(0, self.record)
        rows = texts.rows_at(positions)
        low = max(positions.min() - self.reach, 0)
        high = positions.max() + self.window
        context = sliding_window_view(
            np.pad(texts.data[low:high], (self.reach, self.window)),
            self.reach + self.window,
        )
        context = context[positions - low]
        if alone:
            context[:, : self.reach] = 0
        run = np.empty(len(positions), self.fields)
        self._bytes(run)[:, : self.window] = context[:, self.reach :]
        self._bytes(run)[:, self.window : self.window + self.reach] = context[
            :, self.reach - 1 :: -1
        ]
        run["doc"], run["place"] = doc_ids[rows], positions - texts.bounds[rows]
        run["room_ahead"] = np.minimum(texts.bounds[rows + 1] - positions, self.window)
        run["room_behind"] = np.minimum(run["place"], 0 if alone else self.reach)
        return run.view(self.record)

    def unpacked(self, packed: Texts) -> Iterator[np.ndarray]:
        """Deserialize runs from a binary column, coalescing the short runs that high partition counts produce."""
        entries = packed.data.view(self.record)
        bounds = packed.bounds // self.record.itemsize
        is_short = np.diff(bounds) < _SHORT_RUN
        for start, end in zip(bounds[:-1][~is_short], bounds[1:][~is_short]):
            yield entries[start:end].copy()
        coalesced = entries[is_short.repeat(np.diff(bounds))]
        yield coalesced[
            np.argsort(self._leading(coalesced, self._context_bytes), kind="stable")
        ]

    def without_twins(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate adjacent entries by context. Also return the span of every entry in a duplicate group."""
        is_first = is_group_start(self._leading(run, self._context_bytes))
        if is_first.all():
            return run, np.empty(0, SPAN_DTYPE)
        dups = run[in_duplicate_group(is_first)].view(self.fields)
        positions = dups["place"]
        return run[is_first], make_spans(
            dups["doc"], positions - dups["room_behind"], positions + dups["room_ahead"]
        )

    def merged(self, run: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Merge two sorted runs, using binary search to insert each entry of ``other`` into ``run``."""
        insert_at = np.searchsorted(
            run.view(self.fields)["ahead"], other.view(self.fields)["ahead"]
        )
        insert_at += np.arange(len(other))
        merged = np.empty(len(run) + len(other), self.record)
        from_run = np.ones(len(run) + len(other), bool)
        from_run[insert_at] = False
        merged[insert_at], merged[from_run] = other, run
        return merged

    def shared_windows(self, run: np.ndarray) -> np.ndarray:
        """Return the span covered by duplicate windows around each entry's anchor, omitting entries with none.

        Two windows starting ``shift`` bytes before their anchors are equal if the entries match for ``shift`` bytes
        backward and the remainder forward. In each direction, the longest match is with a neighbour in that sort order.
        These four neighbours usually determine the span, so only unresolved anchors are scanned window by window.
        """
        is_first = is_group_start(self._leading(run, self.anchor))
        run = run[in_duplicate_group(is_first)]
        anchor_ids = np.cumsum(is_first[in_duplicate_group(is_first)])
        entries = run.view(self.fields)
        behind_order = np.argsort(entries["behind"], kind="stable")
        behind_order = behind_order[np.argsort(anchor_ids[behind_order], kind="stable")]
        doc_limits = np.stack([entries["room_behind"], entries["room_ahead"]])
        upper_bounds = np.zeros_like(doc_limits)
        extents = np.zeros_like(doc_limits)
        lcps = []
        for order in (behind_order, slice(None)):
            lcps.append(lcp := self._agreements(run[order]))
            clipped = np.minimum(
                lcp,
                np.minimum(
                    doc_limits[:, order], np.roll(doc_limits[:, order], 1, axis=1)
                ),
            )
            for best, lengths in (
                (upper_bounds, lcp),
                (extents, clipped * (clipped.sum(axis=0) >= self.window)),
            ):
                best[:, order] = np.maximum(
                    best[:, order], np.maximum(lengths, np.roll(lengths, -1, axis=1))
                )
        upper_bounds = np.minimum(upper_bounds, doc_limits)
        unresolved = (extents != upper_bounds).any(axis=0) & (
            upper_bounds.sum(axis=0) >= self.window
        )
        to_scan = np.isin(anchor_ids, anchor_ids[unresolved])
        scan_order = np.cumsum(to_scan)[behind_order[to_scan]] - 1
        extents[:, to_scan] = self._swept(
            scan_order,
            lcps[0][0, to_scan],
            lcps[1][1, to_scan],
            upper_bounds[:, to_scan],
        )
        return make_spans(
            entries["doc"], entries["place"] - extents[0], entries["place"] + extents[1]
        )[extents[1] > 0]

    def _swept(
        self,
        order: np.ndarray,
        lcp_behind: np.ndarray,
        lcp_ahead: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Compute each entry's backward and forward duplicate extents from the LCP arrays of both sort orders."""
        extents = np.zeros_like(bounds)
        group_ids = np.empty(len(lcp_ahead), np.int64)
        for shift in range(self.reach + 1):
            group_ids[order] = np.cumsum(lcp_behind < shift)
            group_ids += np.cumsum(lcp_ahead < self.window - shift) << 32
            candidates = np.flatnonzero(
                (bounds[0] >= shift) & (bounds[1] >= self.window - shift)
            )
            candidates = candidates[np.argsort(group_ids[candidates])]
            dups = candidates[in_duplicate_group(is_group_start(group_ids[candidates]))]
            extents[0][dups], extents[1][dups] = shift, np.maximum(
                extents[1][dups], self.window - shift
            )
        return extents

    def _agreements(self, run: np.ndarray) -> np.ndarray:
        """Return longest common prefix (LCP) lengths with the previous entry, for ``behind`` and ``ahead``."""
        lcps = np.empty((2, len(run)), np.int32)
        for lcp, start, length in zip(
            lcps, (self.window, 0), (self.reach, self.window)
        ):
            field_bytes = self._bytes(run)[:, start : start + length]
            mismatches = np.ones((len(run), length + 1), bool)
            np.not_equal(field_bytes[1:], field_bytes[:-1], out=mismatches[1:, :-1])
            lcp[:] = mismatches.argmax(axis=1)
        return lcps

    def _leading(self, run: np.ndarray, length: int) -> np.ndarray:
        return np.ndarray(len(run), f"S{length}", run, strides=run.strides)

    def _bytes(self, run: np.ndarray) -> np.ndarray:
        return run.view(np.uint8).reshape(-1, self.record.itemsize)


class RunMerger:
    """Incremental, size-tiered run merger. Deduplicates eagerly so that memory scales with distinct entries."""

    def __init__(self, runs: SuffixRuns) -> None:
        self._runs = runs
        self._stack: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(map(len, self._stack))

    def add(self, run: np.ndarray) -> bytes:
        """Add a run and return the spans of any duplicates found, as packed ``SPAN_DTYPE`` records."""
        run, duplicate_spans = self._runs.without_twins(run)
        all_spans = [duplicate_spans]
        while self._stack and len(self._stack[-1]) <= 2 * len(run):
            run, duplicate_spans = self._runs.without_twins(
                self._runs.merged(self._stack.pop(), run)
            )
            all_spans.append(duplicate_spans)
        self._stack.append(run)
        return b"".join(all_spans)

    def drain(self) -> np.ndarray:
        """Remove all buffered entries and return them as a single sorted run."""
        merged = np.empty(0, self._runs.record)
        while self._stack:
            merged = self._runs.merged(self._stack.pop(), merged)
        return merged

"""Find the minimum-cost edits that make a conversation's role sequence valid, using weighted CYK parsing.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs. The grammar
is in Chomsky normal form. A *phrase* (nonterminal) such as ``"su"`` derives the repairs of a span that can follow
a system turn and end with a user turn. ``^`` marks the start of the conversation::

    pr -> pq qr                      for any three speakers
    pq -> keep | rerole | insert     where q may follow p
    pp -> delete

A span's chart *cell* holds the minimum (cost, edit script) per phrase. Cells are closed under insertions before
their rows, and the last cell also under trailing insertions. As a result, no edit script of a span is a prefix of
another, and the lexicographically smallest script of a span is the concatenation of those of its subspans.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1
SPEAKERS = "^sua"
# Valid role transitions, and the roles that an edit may assign.
STEPS = ("^s", "^u", "su", "ua", "au")
NEW_ROLES = {"u": "user", "a": "assistant"}
START_PHRASES = ("^^", "^a")
# A usable row is encoded as its role's initial or OTHER_ROLE, uppercased if truncated. Any other row is UNUSABLE.
OTHER_ROLE, UNUSABLE = "o", "-"
CHART_WIDTH = 8

Repair = tuple[int, str, str]
"""The cost, the edit script (one letter per edit), and the most recent speaker after each edit."""

Cell = dict[str, Repair]


def _select_cheapest(derivations: Iterable[tuple[str, Repair]]) -> Cell:
    cell = {}
    for phrase, repair in derivations:
        if phrase not in cell or repair < cell[phrase]:
            cell[phrase] = repair
    return cell


def _combine_spans(left: Cell, right: Cell) -> Iterator[tuple[str, Repair]]:
    """Yield every derivation that applies a binary rule to two adjacent spans."""
    for (first, middle), (cost, edit_script, speakers) in left.items():
        for last in SPEAKERS:
            if suffix := right.get(middle + last):
                yield first + last, (
                    cost + suffix[0],
                    edit_script + suffix[1],
                    speakers + suffix[2],
                )


def _insertion_closure() -> Cell:
    """Compute the chart cell for the empty span, where only insertions apply."""
    cell = {speaker * 2: (0, "", "") for speaker in SPEAKERS}
    cell |= {
        transition: (COSTS[INSERT], INSERT, transition[1])
        for transition in STEPS
        if transition[1] in NEW_ROLES
    }
    while cell != (next_cell := _select_cheapest(_combine_spans(cell, cell))):
        cell = next_cell
    return cell


def _row_edits(symbol: str) -> Iterator[tuple[str, Repair]]:
    for speaker in SPEAKERS:
        yield speaker * 2, (COSTS[DELETE], DELETE, speaker)
    for transition in STEPS if symbol != UNUSABLE else ():
        edit = KEEP if transition[1] == symbol.lower() else REROLE
        if edit == KEEP or transition[1] in NEW_ROLES:
            yield transition, (
                COSTS[edit] + TRUNCATION_COST * symbol.isupper(),
                edit,
                transition[1],
            )


_INSERTIONS = _insertion_closure()
_ROW_CELLS = {
    symbol: _select_cheapest(_combine_spans(_INSERTIONS, dict(_row_edits(symbol))))
    for symbol in "suaoSUAO-"
}


def parse(cells: Sequence[Cell]) -> Cell:
    """Combine the cells of adjacent spans into one, filling the chart in order of increasing span length.

    The grammar derives every repair under every bracketing, so inputs longer than ``CHART_WIDTH`` are parsed in
    chunks and combined recursively. This gives the same cell in linear time.
    """
    if len(cells) > CHART_WIDTH:
        return parse([parse(chunk) for chunk in batched(cells, CHART_WIDTH)])
    chart = {(start, start + 1): cell for start, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start, stop in enumerate(range(length, len(cells) + 1)):
            derivations = (
                _combine_spans(chart[start, split], chart[split, stop])
                for split in range(start + 1, stop)
            )
            chart[start, stop] = _select_cheapest(chain.from_iterable(derivations))
    return chart[0, len(cells)]


def parse_rows(symbols: str, is_last: bool = True) -> Cell:
    """Parse one or more consecutive rows into a chart cell."""
    cell = parse([_ROW_CELLS[symbol] for symbol in symbols])
    return _select_cheapest(_combine_spans(cell, _INSERTIONS)) if is_last else cell


def best_phrase(cell: Cell) -> str:
    """Return the start phrase of a full conversation's minimum-cost repair."""
    return min(START_PHRASES, key=cell.get)


def compact_cell(cell: Cell) -> list[dict]:
    """Return a constant-size summary for parsing longer spans: each ``phrase`` and ``cost``, sorted by edit script."""
    return [
        {"phrase": phrase, "cost": cell[phrase][0]}
        for phrase in sorted(cell, key=lambda key: cell[key][1])
    ]


def expand_cell(entries: list[dict]) -> Cell:
    """Rebuild a cell from its summary, representing each edit script by one character with the same sort order."""
    return {
        entry["phrase"]: (entry["cost"], chr(rank), entry["phrase"][1])
        for rank, entry in enumerate(entries)
    }

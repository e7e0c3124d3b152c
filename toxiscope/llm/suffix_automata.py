"""Suffix automata of word sequences, cut down to what occurs at two places or more.

A state stands for all strings that end at the same places.  Its link leads to the longest
suffix that ends at more places, so a text can be read word by word and the longest known
string that ends at each word is always at hand.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

#: Transitions by word, suffix link and longest string of each state; state 0 is the empty string.
Automaton = tuple[list[dict[int, int]], list[int], list[int]]


def repeated_strings(passages: Iterable[tuple[Sequence[int], int]]) -> Automaton:
    """The automaton of all strings with two or more places in ``passages`` (words, number of places)."""
    moves: list[dict[int, int]] = [{}]
    link, longest, places = [-1], [0], [0]

    def split(state: int, word: int, target: int) -> int:
        """Give the strings that lead from ``state`` to ``target`` a state of their own."""
        copy = len(moves)
        moves.append(moves[target].copy())
        link.append(link[target])
        longest.append(longest[state] + 1)
        places.append(0)
        link[target] = copy
        while state >= 0 and moves[state].get(word) == target:
            moves[state][word] = copy
            state = link[state]
        return copy

    for words, copies in passages:
        last = 0
        for word in words:
            target = moves[last].get(word)
            if target is None:
                new, state = len(moves), last
                moves.append({})
                longest.append(longest[last] + 1)
                places.append(0)
                link.append(0)
                while state >= 0 and word not in moves[state]:
                    moves[state][word] = new
                    state = link[state]
                if state >= 0:
                    target = moves[state][word]
                    link[new] = target if longest[target] == longest[state] + 1 else split(state, word, target)
                last = new
            else:
                last = target if longest[target] == longest[last] + 1 else split(last, word, target)
            places[last] += copies
    for state in sorted(range(1, len(moves)), key=longest.__getitem__, reverse=True):
        places[link[state]] += places[state]
    kept = [0, *(s for s in range(1, len(moves)) if places[s] > 1)]
    number = {s: i for i, s in enumerate(kept)}
    return ([{w: number[t] for w, t in moves[s].items() if t in number} for s in kept],
            [number.get(link[s], -1) for s in kept], [longest[s] for s in kept])


def covered(automaton: Automaton, words: Sequence[int], window: int) -> list[tuple[int, int]]:
    """Maximal parts (start, end) of ``words`` covered by known strings of ``window`` words."""
    moves, link, longest = automaton
    state = size = 0
    found: list[tuple[int, int]] = []
    for end, word in enumerate(words, 1):
        target = moves[state].get(word)
        while target is None and state:
            state = link[state]
            size = longest[state]
            target = moves[state].get(word)
        if target is None:
            continue
        state, size = target, size + 1
        if size >= window:
            start = end - window
            if found and found[-1][1] >= start:
                start = found.pop()[0]
            found.append((start, end))
    return found

"""A generalised suffix automaton that indexes every contiguous word sequence in a set of templates."""

from collections import defaultdict
from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Finds common substrings of at least ``min_match`` words between a text and ``templates`` in a single pass."""

    def __init__(self, templates: Sequence[Sequence[bytes]], min_match: int):
        self._min_match = min_match
        self._edges = [{}]
        self._link = [-1]
        self._depth = [0]
        prefixes = []
        for template_id, words in enumerate(templates):
            state = 0
            for stop, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, template_id, stop))
        # End positions (endpos) of each state's substrings, as (template_id, stop) pairs.
        self._stops = defaultdict(list)
        for state, template_id, stop in prefixes:
            for suffix in self._long_suffixes(state):
                self._stops[suffix].append((template_id, stop))

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``stop, length, state`` for the longest match ending at each word, if at least ``min_match`` long."""
        edges, vocabulary = self._edges, self._edges[0]
        state = length = 0
        for stop, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = self._link[state]
                length = self._depth[state]
            state, length = edges[state][word], length + 1
            if length >= self._min_match:
                yield stop, length, state

    def matches(self, words: Sequence[bytes]) -> dict[int, list[tuple[int, int, int]]]:
        """Return the maximal matches for each template as (text start, template start, length) tuples."""
        maximal_matches = {}
        for stop, max_length, state in self.matching_statistics(words):
            lengths = {}
            for suffix in self._long_suffixes(state):
                for end_position in self._stops[suffix]:
                    lengths.setdefault(
                        end_position, min(max_length, self._depth[suffix])
                    )
            for (template_id, template_stop), length in lengths.items():
                maximal_matches[template_id, stop - length, template_stop - length] = (
                    length
                )
        by_template = defaultdict(list)
        for (template_id, start, template_start), length in sorted(
            maximal_matches.items()
        ):
            by_template[template_id].append((start, template_start, length))
        return by_template

    def _long_suffixes(self, state: int) -> Iterator[int]:
        while self._depth[state] >= self._min_match:
            yield state
            state = self._link[state]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._edges[last]:
            return self._one_deeper(last, word)
        state = self._add({}, 0, self._depth[last] + 1)
        while last >= 0 and word not in self._edges[last]:
            self._edges[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._one_deeper(last, word)
        return state

    def _one_deeper(self, source: int, word: bytes) -> int:
        """Return the state reached from ``source`` on ``word``, cloning it if it also represents longer substrings."""
        target = self._edges[source][word]
        if self._depth[target] == self._depth[source] + 1:
            return target
        self._link[target] = clone = self._add(
            dict(self._edges[target]), self._link[target], self._depth[source] + 1
        )
        while source >= 0 and self._edges[source].get(word) == target:
            self._edges[source][word] = clone
            source = self._link[source]
        return clone

    def _add(self, edges: dict[bytes, int], link: int, depth: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._edges) - 1

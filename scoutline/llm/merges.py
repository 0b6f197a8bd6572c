"""Exact byte-pair encoding (BPE) in linear time, without applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's
text (Berglund and van der Merwe, 2023). It is therefore enough to find all tokens in a piece with a single
Aho-Corasick pass, then chain the compatible ones.
"""

import ahocorasick

from scoutline.llm.tokenizer_file import byte_alphabet

MAX_CACHED_PAIRS = 500_000
NO_TOKEN = -1
_WORD_END_SHIFT = 0x200


class PairTable(dict):
    """Lazy cache of whether a token pair is compatible (encodes to itself), keyed by ``left * size + right``."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size
        self._ranks: dict[int, int] = {}
        self._origins = [(-1, NO_TOKEN, NO_TOKEN)] * size

    def add_merge(self, left: int, right: int, merged: int) -> None:
        """Register a merge rule. Rules must be added in rank order."""
        rank = len(self._ranks)
        self._ranks[left * self.size + right] = rank
        self._origins[merged] = rank, left, right

    def stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        no_merge_rank = rank_limit = len(self._ranks)
        while self._ranks.get(left * self.size + right, no_merge_rank) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # When ranks are equal, the leftmost merge is applied first.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        left, right = divmod(pair_key, self.size)
        self[pair_key] = compatible = left == NO_TOKEN or self.stay_apart(left, right)
        return compatible


class Merges:
    """Index of a BPE model's reachable tokens, used to encode pieces and count the tokens in their prefixes."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        size = max(vocab.values()) + 1
        self._marks_word_ends = bool(suffix)
        self._compatible = PairTable(size)

        # Map word-final bytes to distinct characters so the end-of-word suffix needs no further handling.
        patterns = {vocab[char]: char for char in byte_alphabet()}
        if suffix:
            patterns |= {
                vocab[char + suffix]: self._as_word(char) for char in byte_alphabet()
            }
        for merge in model["merges"]:
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            if (
                left in patterns
                and right in patterns
                and self._compatible.stay_apart(left, right)
            ):
                patterns[merged] = patterns[left] + patterns[right]
                self._compatible.add_merge(left, right, merged)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = [0] * size
        self._shorter = [NO_TOKEN] * size
        token_ids = {pattern: token for token, pattern in patterns.items()}
        for pattern, token in token_ids.items():
            self._automaton.add_word(pattern, token)
            self._lengths[token] = len(pattern)
            prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
            self._shorter[token] = next(
                (token_ids[prefix] for prefix in prefixes if prefix in token_ids),
                NO_TOKEN,
            )
        self._automaton.make_automaton()

    @staticmethod
    def _as_word(piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + _WORD_END_SHIFT)

    def encode(self, piece: str) -> list[int]:
        """Encode a piece by taking the longest token compatible with the previous one, backtracking if there is none.

        Each prefix has a unique encoding, so the search never reaches the same position twice.
        """
        if self._marks_word_ends:
            piece = self._as_word(piece)
        lengths = self._lengths
        shorter = self._shorter
        compatible = self._compatible
        size, end = compatible.size, len(piece)
        longest_match = [NO_TOKEN] * end
        for match_end, token in self._automaton.iter(piece):
            longest_match[match_end + 1 - lengths[token]] = token

        tokens = [NO_TOKEN]
        position = 0
        token = longest_match[0]
        while True:
            if compatible[tokens[-1] * size + token]:
                tokens.append(token)
                position += lengths[token]
                if position == end:
                    return tokens[1:]
                token = longest_match[position]
            else:
                while (token := shorter[token]) == NO_TOKEN:
                    token = tokens.pop()
                    position -= lengths[token]

    def prefix_counts(self, piece: str) -> list[int]:
        """Return the token count of every prefix of a piece, starting with the empty prefix.

        Exactly one of the tokens that end a prefix is compatible with the last token of the preceding text.
        """
        lengths = self._lengths
        compatible = self._compatible
        size = compatible.size
        last_tokens = [NO_TOKEN]
        counts = [0]
        prefix_length = 0
        for match_end, token in self._automaton.iter(piece):
            if match_end == prefix_length:
                start = match_end + 1 - lengths[token]
                if compatible[last_tokens[start] * size + token]:
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    prefix_length += 1
        return counts

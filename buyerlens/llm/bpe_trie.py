"""Batch byte-pair encoding of words using a depth-first trie traversal.

A token sequence is a word's encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes gives the same two tokens. A prefix's encoding is therefore
determined by its last token: the unique token that ends there and is compatible with the last token
of the preceding prefix. That state is computed once per trie node and reused by all words below it.
"""

from collections.abc import Iterable, Iterator, Sequence

# Tokens below 256 are single bytes, and the next 256 are their end-of-word variants.
WORD_END = 256
ALPHABET_SIZE = 512

_TERMINAL_KEY = -1
_MAX_CACHED_PAIRS = 1 << 17

Trie = dict[int, "Trie | bytes"]


class MergeRules:
    """BPE merge rules in priority order. Merge i produces token ``ALPHABET_SIZE + i``.

    If ``word_ends`` is false, the last byte of a word is treated like any other byte.
    """

    def __init__(
        self, merges: Sequence[tuple[int, int]], word_ends: bool = True
    ) -> None:
        self._halves = [None] * ALPHABET_SIZE + list(merges)
        self._merged = {pair: token for token, pair in enumerate(merges, ALPHABET_SIZE)}
        self._apart: dict[int, bool] = {}
        token_bytes = [bytes([symbol % WORD_END]) for symbol in range(ALPHABET_SIZE)]
        ends_word = [symbol >= WORD_END for symbol in range(ALPHABET_SIZE)]
        reachable = [True] * ALPHABET_SIZE
        for token, (left, right) in enumerate(merges, ALPHABET_SIZE):
            token_bytes.append(token_bytes[left] + token_bytes[right])
            ends_word.append(ends_word[right])
            reachable.append(
                reachable[left] and reachable[right] and self._meet(left, right, token)
            )

        self._lengths = [len(byte_seq) for byte_seq in token_bytes]
        self._longest = max(self._lengths)
        self._inner, self._final = {}, {}
        for token, byte_seq in enumerate(token_bytes):
            if reachable[token]:
                (self._final if ends_word[token] else self._inner)[byte_seq] = token
        if not word_ends:
            self._final = self._inner

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield ``(word, tokens)`` for each word. ``words`` must be distinct and non-empty."""
        path, last_tokens = bytearray(), []
        stack = [(0, byte, child) for byte, child in build_trie(words).items()]
        while stack:
            depth, byte, node = stack.pop()
            del path[depth:], last_tokens[depth:]
            if isinstance(node, dict):
                path.append(byte)
                suffix = bytes(path[-self._longest :])
                last_tokens.append(
                    self._last_token(suffix, depth + 1, last_tokens, self._inner)
                )
                stack += [(depth + 1, byte, child) for byte, child in node.items()]
            else:
                yield node, self._finish(node, last_tokens)

    def _finish(self, word: bytes, last_tokens: list[int]) -> list[int]:
        """Process the unshared suffix of ``word``, then backtrack to recover its tokens."""
        for end in range(len(last_tokens) + 1, len(word)):
            suffix = word[max(end - self._longest, 0) : end]
            last_tokens.append(self._last_token(suffix, end, last_tokens, self._inner))
        end = len(word)
        tokens = [
            self._last_token(word[-self._longest :], end, last_tokens, self._final)
        ]
        while end := end - self._lengths[tokens[-1]]:
            tokens.append(last_tokens[end - 1])
        return tokens[::-1]

    def _last_token(
        self, suffix: bytes, end: int, last_tokens: list[int], token_lookup: dict
    ) -> int:
        """Return the last token of the prefix of length ``end``, which ends in ``suffix``."""
        suffix_start = end - len(suffix)
        for offset in range(len(suffix) - 1):
            token = token_lookup.get(suffix[offset:])
            if token is not None:
                start = suffix_start + offset
                if start == 0 or self._stay_apart(last_tokens[start - 1], token):
                    return token
        return token_lookup[suffix[-1:]]

    def _stay_apart(self, left: int, right: int) -> bool:
        n_tokens = len(self._halves)
        cache_key = left * n_tokens + right
        is_compatible = self._apart.get(cache_key)
        if is_compatible is None:
            if len(self._apart) >= _MAX_CACHED_PAIRS:
                self._apart.clear()
            is_compatible = self._apart[cache_key] = self._meet(left, right, n_tokens)
        return is_compatible

    def _meet(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that both tokens can form side by side and are not merged before ``rank_limit``.

        Undoes merges in reverse order. At each step, the pair spanning the boundary must not have
        a merge that applies earlier than the one just undone. Ties go to the leftmost merge.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < ALPHABET_SIZE and right < ALPHABET_SIZE:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def build_trie(words: Iterable[bytes]) -> Trie:
    """Build a trie of nested dicts keyed by byte. A single-word branch is stored as that word."""
    root: Trie = {}
    for word in words:
        node = root
        for depth, byte in enumerate(word, 1):
            child = node.setdefault(byte, word)
            if child is word:
                break
            if isinstance(child, bytes):
                child = node[byte] = {
                    child[depth] if depth < len(child) else _TERMINAL_KEY: child
                }
            node = child
        else:
            node[_TERMINAL_KEY] = word
    return root

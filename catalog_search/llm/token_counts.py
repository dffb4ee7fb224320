"""Token counts under a unigram model, with one forward pass per shared prefix."""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from catalog_search.llm.words import slices, texts_of
from catalog_search.workers import ensure_importable

SPACE = "▁"
MAX_NODES, MAX_COUNTS = 1_000_000, 500_000
#: Characters of a pre-token that become trie nodes; the rest of a longer one is scored as it comes.
TRIE_DEPTH = 64
BATCH_BYTES = 4_000_000


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log probabilities of a vocabulary listed from frequent to rare, by Zipf's law."""
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


def vocabulary(model: bytes) -> list[str]:
    """The ordinary pieces of a sentencepiece model file, in its order."""
    from sentencepiece import SentencePieceProcessor
    m = SentencePieceProcessor(model_proto=model)
    return [m.id_to_piece(i) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]


class PrefixScores:
    """A trie of pre-tokens whose nodes hold the best segmentation of their prefix.

    The forward score of a prefix is the best sum of piece scores over its
    segmentations; it depends on nothing after it, so pre-tokens that share a
    prefix share the work.  Ties go to fewer tokens.  A character outside the
    vocabulary costs one token per UTF-8 byte, each scored below any piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.byte = min(scores.values(), default=0.0) - 10
        ends: dict[str, set[int]] = {}
        for piece in scores:
            ends.setdefault(piece[-1], set()).add(len(piece))
        #: Lengths of the longer pieces that end with each character.
        self.lengths = {c: sorted(n - {1}) for c, n in ends.items()}
        self.counts: dict[bytes, int] = {}
        self.clear()

    def clear(self) -> None:
        """Forget the trie; the terminal counts stay."""
        #: Child of a node by character, at ``node << 21 | code point``; flat, so that it costs no garbage collection.
        self.children: dict[int, int] = {}
        self.best, self.tokens = array("d", [0.0]), array("q", [0])

    def _step(self, text: str, end: int, best: list[float], tokens: list[int]) -> None:
        """Append the best score of ``text[:end]`` and its tokens, given those of all shorter prefixes."""
        last = text[end - 1]
        score = self.scores.get(last)
        size = 1 if score is not None else len(last.encode("utf-8", "replace"))
        top = best[end - 1] + (self.byte * size if score is None else score)
        count = tokens[end - 1] + size
        for n in self.lengths.get(last, ()):
            if n > end:
                break
            score = self.scores.get(text[end - n:end])
            if score is not None:
                score += best[end - n]
                if score > top or score == top and tokens[end - n] + 1 < count:
                    top, count = score, tokens[end - n] + 1
        best.append(top)
        tokens.append(count)

    def count(self, word: bytes) -> int:
        """Tokens in the best segmentation of one word with its leading space mark."""
        text = SPACE + word.decode("utf-8", "replace")
        best, tokens, node = [0.0], [0], 0
        for end, char in enumerate(text, 1):
            if end > TRIE_DEPTH:
                self._step(text, end, best, tokens)
                continue
            key = node << 21 | ord(char)
            node = self.children.get(key)
            if node is None:
                self._step(text, end, best, tokens)
                node = self.children[key] = len(self.best)
                self.best.append(best[-1])
                self.tokens.append(tokens[-1])
            else:
                best.append(self.best[node])
                tokens.append(self.tokens[node])
        return tokens[-1]

    def total(self, words: list[bytes]) -> int:
        """Tokens of a text, given its words."""
        for word in set(words):
            if word not in self.counts:
                self.counts[word] = self.count(word)
        return sum(map(self.counts.__getitem__, words))


def _counter(pieces: list[str]) -> Callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixScores(zipf_scores(pieces))
        for batch in slices(batches, BATCH_BYTES):
            words = [x.split() for x in texts_of(batch.column("text"))]
            if len(trie.best) > MAX_NODES:
                trie.clear()
            if len(trie.counts) > MAX_COUNTS:
                trie.counts.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array(map(trie.total, words), pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Words and unigram tokens of each document, one row per input row: doc_id, n_words, n_tokens.

    ``model`` is the content of a sentencepiece file; its pieces, frequent
    first, get Zipf scores.  Pre-tokens are the words between ASCII white
    space, each with one leading space mark.  A null text has none.  Each task
    keeps its own trie of bounded size, so nothing is shuffled.
    """
    ensure_importable(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _counter(vocabulary(model)), "doc_id bigint, n_words bigint, n_tokens bigint")

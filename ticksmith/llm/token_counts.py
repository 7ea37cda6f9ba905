"""Token counts of whole texts under a unigram vocabulary.

A word is cut into the pieces whose scores add up to the most. The best score of a word's first n
bytes of text depends on those alone, so words that begin alike share the work: the distinct words of
a batch form a trie, walked in sorted order, and each node's forward score is computed once. The
number of pieces at a word's last node is its token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticksmith.llm import textbytes
from ticksmith.llm.frames import map_arrow

WORD_START = "▁"
KEPT_WORDS = 1_000_000


class UnigramCounts(dict):
    """Maps a word (bytes) to its number of tokens; filled from the trie of each batch's new words."""

    _open: dict[str, "UnigramCounts"] = {}

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        # lengths of the pieces with the same last two letters, longest first; one letter always comes last
        self._lengths = {end: (*sorted(found - {1}, reverse=True), 1) for end, found in lengths.items()}
        self._unknown = min(scores.values(), default=0.0) - 10.0

    @classmethod
    def of(cls, path: str) -> "UnigramCounts":
        """The worker's own instance for a vocabulary file.

        The file lists pieces from common to rare without probabilities, so a piece's score is the
        logarithm of its share under Zipf's law.
        """
        if path not in cls._open:
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            plain = [pieces.id_to_piece(i) for i in range(len(pieces))
                     if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
            cls._open[path] = cls({piece: -math.log(rank + 2.0) for rank, piece in enumerate(plain)})
        return cls._open[path]

    def learn(self, words: set[bytes]) -> None:
        """Count the tokens of new words in one walk over their trie."""
        if len(self) > KEPT_WORDS:
            self.clear()
        scores, lengths, unknown = self._scores.get, self._lengths.get, self._unknown
        best, tokens, before = [0.0], [0], ""
        for text, word in sorted((WORD_START + w.decode("utf-8", "replace"), w) for w in words if w not in self):
            same = 0
            for a, b in zip(text, before):
                if a != b:
                    break
                same += 1
            del best[same + 1:], tokens[same + 1:]
            for end in range(same + 1, len(text) + 1):
                top, count = best[end - 1] + unknown, 0
                for length in lengths(text[max(0, end - 2):end], (1,)):
                    if length <= end:
                        start = end - length
                        score = scores(text[start:end])
                        if score is not None and best[start] + score > top:
                            top, count = best[start] + score, tokens[start] + 1
                if not count:  # a character that no piece covers costs one token for each of its bytes
                    count = tokens[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
                best.append(top)
                tokens.append(count)
            before, self[word] = text, tokens[-1]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words, n_tokens of every document; a null or blank text has none.

    `vocabulary` is a sentencepiece model file. Words are runs without ASCII white space.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = UnigramCounts.of(vocabulary)
        for batch in textbytes.chunks(batches):
            data, offsets = textbytes.flat(batch.column("text"))
            whole = data.tobytes()
            texts = [whole[a:b].split() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            known.learn(set().union(*texts))
            totals = np.array([(len(words), sum(map(known.__getitem__, words))) for words in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals[:, 0]), pa.array(totals[:, 1])],
                                             names=["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").transform(map_arrow, count, "doc_id long, n_words long, n_tokens long")

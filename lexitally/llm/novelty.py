"""Measure a string's novelty by how many bytes it adds to a Zstandard frame.

The compressor uses a dictionary of common identifier words, and the frame contains the surrounding
text. Names and placeholders mostly compress to back-references into one or the other. A generated
key has no such matches, so it compresses to about the same size forwards and reversed.
"""

from collections.abc import Iterable
from typing import NamedTuple

import zstandard

LEVEL = 19

# Words that are common in identifiers and placeholders in source code and configuration.
IDENTIFIER_WORDS = """
    access account action address admin algorithm application argument attribute authentication
    authorization backend bearer buffer build cache callback certificate change check class client
    column command configuration connection container content context cookie create credentials
    current custom database debug decode default delete description development directory disabled
    document dummy element enabled encode encryption endpoint environment error event example
    exception expires export factory false field file filter format function generate global group
    handler hash header here host identifier import index information initialize input insert
    instance internal invalid length list load local location login manager master message metadata
    method missing model module namespace network number object option output package parameter
    parser password path placeholder please policy prefix private process production profile project
    property provider public query random read reference refresh registry replace repository request
    required reset resource response result return sample schema secret security self server service
    session settings signature source staging state status storage stream string system table target
    template test timeout token type undefined update username value variable verify version your
""".split()


class Novelty(NamedTuple):
    """Compression-based novelty scores for a string.

    Attributes:
        per_byte: The compressed bytes added per byte of the string.
        against_reverse: The ratio of the bytes added by the string to those added by its reverse.
            This is close to 1 for a random string, regardless of its alphabet.
    """

    per_byte: float
    against_reverse: float


class NoveltyMeter:
    """Scores novelty using a dictionary of ``IDENTIFIER_WORDS`` and extra words in three casings."""

    def __init__(self, extra_words: Iterable[str] = ()):
        words = [*extra_words, *IDENTIFIER_WORDS]
        casings = (
            "_".join(words).upper(),
            "".join(map(str.capitalize, words)),
            "_".join(words),
        )
        dictionary = zstandard.ZstdCompressionDict(
            "\n".join(casings).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=LEVEL)
        self._compress = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary
        ).compress
        # Zstandard leaves literals uncompressed when there are few. This prefix has the letters of
        # identifiers but none of their words, so letters cost the same in short and long texts.
        self._opening = " ".join(IDENTIFIER_WORDS[::2]).encode()[::-1]

    def measure(self, candidate: bytes, surrounding_text: bytes) -> Novelty:
        """Score a non-empty string, ignoring any copies of it in the surrounding text."""
        context = self._opening + surrounding_text.replace(candidate, b"")
        base_size, forward_size, reverse_size = (
            len(self._compress(context + suffix))
            for suffix in (b"", candidate, candidate[::-1])
        )
        added_bytes = max(forward_size - base_size, 0)
        return Novelty(
            added_bytes / len(candidate), added_bytes / max(reverse_size - base_size, 1)
        )

"""Byte-level BPE with a pretrained vocabulary: speculative encoding with verification, and decoding."""

from shelfrank.llm.bpe.codec import decode, encode, round_trip
from shelfrank.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode", "encode", "round_trip"]

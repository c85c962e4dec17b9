"""Pretrained tokenizers, loaded from their vocabulary files."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

# Pre-tokenization regex that byte-level BPE vocabularies expect to be applied before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file's name and content, serialized with the tasks that use it."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a `.tiktoken`, `.json` or `.model` file. The folder defaults to `TOKENIZER_DIR`."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                "name the folder of the vocabulary files, or set TOKENIZER_DIR"
            )
        if Path(name).suffix not in _COUNTER_LOADERS:
            raise ValueError(
                f"{name} doesn't end in one of {', '.join(_COUNTER_LOADERS)}"
            )
        return cls(name, Path(folder, name).read_bytes())

    @property
    def version(self) -> str:
        """The name plus a content hash, so that counts from different vocabularies never mix."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def counter(self) -> TokenCounter:
        """Return a token-counting function. Special token strings are treated as ordinary text."""
        return _COUNTER_LOADERS[Path(self.name).suffix](self.content)


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    import tiktoken

    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}

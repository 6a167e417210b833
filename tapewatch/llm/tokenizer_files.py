"""Helpers for loading pretrained tokenizers. Tokenizer libraries are imported only by the operators that use them."""

import os
from pathlib import Path


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a file from a local folder, ``$TOKENIZER_DIR`` by default. The file is not needed on executors."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def build_byte_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(0x100)
    ]


def load_sentencepiece_processor(model: bytes):
    """Create a SentencePiece processor from a serialized model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def get_piece_bytes(processor) -> list[bytes]:
    """Return the decoded bytes for each id of a SentencePiece model. Control and unknown pieces are empty."""

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return b""
        return (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    return [decode_piece(piece_id) for piece_id in range(processor.get_piece_size())]

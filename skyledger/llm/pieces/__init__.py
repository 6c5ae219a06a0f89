"""SentencePiece encoding and decoding, with a source span for every encoded piece."""

"""Path resolution for the vocabulary files of public tokenizers."""

import os


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read once on the driver and sent to the executors, so they need no local copy.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)

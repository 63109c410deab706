import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from candlemill.execution import create_local_dataframe
from candlemill.llm.jobs import load_vocabulary
from candlemill.llm.tables import SCHEMAS


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        create_local_dataframe(spark, [], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)

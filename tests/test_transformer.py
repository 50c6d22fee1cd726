"""Tests for user-supplied transformers: tokenizer loading, padding and fine-tuning, using a linear stub network."""

import importlib.util
import io

import numpy as np
import pyarrow as pa
import pytest

from tonesift.learning import fine_tuning
from tonesift.learning.fine_tuning import Framework, TrainingConfig
from tonesift.models import transformer
from tonesift.models.base import ModelError
from tonesift.models.networks import TorchNetwork
from tonesift.models.tokenizer_files import open_tokenizer
from tonesift.sources.tables import create_small_df

START, PAD, END, UNKNOWN, OK, NO, O_CONTINUED, K = range(8)
N_WEIGHTS = 20_000


class LinearNetwork:
    """Stub network whose class-1 logit sums per-token weights, indexed from the end of a large weight vector."""

    def __init__(self, paths):
        self._weights = np.fromfile(paths["model.onnx"], np.float32)

    def weights(self):
        return self._weights

    def logits(self, input_ids, attention_mask, weights=None):
        margins = (
            (self._weights if weights is None else weights)[~input_ids] * attention_mask
        ).sum(axis=1)
        return np.column_stack([np.zeros_like(margins), margins])

    def gradient(self, weights, input_ids, attention_mask, labels):
        margins = self.logits(input_ids, attention_mask, weights)[:, 1]
        gradient = np.zeros_like(weights)
        np.add.at(
            gradient,
            ~input_ids,
            attention_mask
            * (1 / (1 + np.exp(-margins)) - labels)[:, None]
            / len(labels),
        )
        return np.logaddexp(0, (1 - 2 * labels) * margins).mean(), gradient

    def export(self, weights):
        return {"model.onnx": weights.tobytes()}


@pytest.fixture
def folder(tmp_path):
    model_dir = tmp_path / "my model"
    model_dir.mkdir()
    (model_dir / "vocab.txt").write_text("ok 9\nno 8\no@@ 2\nk 1\n")
    (model_dir / "bpe.codes").write_text("o k</w> 9\nn o</w> 8\n")
    np.zeros(N_WEIGHTS, np.float32).tofile(model_dir / "model.onnx")
    return model_dir


def open_bpe_tokenizer(model_dir):
    return open_tokenizer(
        {name: str(model_dir / name) for name in ("vocab.txt", "bpe.codes")}
    )


def test_loads_bpe_tokenizer_from_vocab_and_codes_files(folder):
    tokenizer = open_bpe_tokenizer(folder)
    assert (tokenizer.start_id, tokenizer.end_id, tokenizer.pad_id) == (START, END, PAD)
    assert tokenizer.encode(pa.array(["ok no", "ook k ?"])).to_pylist() == [
        [OK, NO],
        [O_CONTINUED, OK, K, UNKNOWN],
    ]


def test_loads_tokenizer_json_with_truncation_disabled(tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    hf_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[CLS]": 0, "[SEP]": 1, "[PAD]": 2, "ok": 3})
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    hf_tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 1), ("[CLS]", 0)
    )
    hf_tokenizer.enable_truncation(3)
    hf_tokenizer.save(str(tmp_path / "tokenizer.json"))
    tokenizer = open_tokenizer({"tokenizer.json": str(tmp_path / "tokenizer.json")})
    assert (tokenizer.start_id, tokenizer.end_id, tokenizer.pad_id) == (0, 1, 2)
    assert tokenizer.encode(pa.array(["ok " * 5])).to_pylist() == [[3] * 5]


def test_loads_sentencepiece_model(tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    model_buffer = io.BytesIO()
    sentences = iter(["ok no", "no ok ok"])
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=sentences, model_writer=model_buffer, model_type="char"
    )
    (tmp_path / "tokenizer.model").write_bytes(model_buffer.getvalue())
    tokenizer = open_tokenizer({"tokenizer.model": str(tmp_path / "tokenizer.model")})
    (ids,) = tokenizer.encode(pa.array(["ok no"])).to_pylist()
    assert (
        sentencepiece.SentencePieceProcessor(
            model_proto=model_buffer.getvalue()
        ).decode(ids)
        == "ok no"
    )


def test_pad_batch_pads_to_longest_sequence_and_truncates_to_width(folder):
    ids, mask = transformer.pad_batch(
        pa.array([[], [PAD], [OK, NO, OK, NO]]), open_bpe_tokenizer(folder), width=5
    )
    assert ids.tolist() == [
        [START, END, PAD, PAD, PAD],
        [START, PAD, END, PAD, PAD],
        [START, OK, NO, OK, END],
    ]
    assert mask.tolist() == [[1, 1, 0, 0, 0], [1, 1, 1, 0, 0], [1, 1, 1, 1, 1]]
    assert transformer.pad_batch(
        pa.array([[OK]]), open_bpe_tokenizer(folder), width=256
    )[0].shape == (1, 3)


@pytest.mark.parametrize("batch_size", [1, 2, 64])
def test_logits_preserve_input_order_and_network_loads_once(
    spark, folder, monkeypatch, batch_size
):
    np.ones(N_WEIGHTS, np.float32).tofile(folder / "model.onnx")
    open_calls = []
    monkeypatch.setattr(
        transformer,
        "open_network",
        lambda paths: open_calls.append(paths) or LinearNetwork(paths),
    )
    model = transformer.load_transformer(
        spark, str(folder), width=6, batch_size=batch_size
    )
    logits = model.logits(
        model.tokenizer.encode(pa.array(["ok " * length for length in (3, 0, 9, 1, 2)]))
    )
    assert logits[:, 1].tolist() == [5, 2, 6, 3, 4]
    assert len(open_calls) == 1 and model.name == "my model"


def test_load_transformer_fails_fast_on_missing_files(spark, folder):
    with pytest.raises(ModelError, match="vocab.txt with bpe.codes"):
        transformer.load_transformer(spark, str(folder.parent))


@pytest.mark.skipif(
    importlib.util.find_spec("torch") is not None,
    reason="needs an environment without torch",
)
def test_torch_network_reports_missing_dependencies():
    with pytest.raises(ModelError, match="torch and transformers"):
        TorchNetwork({})


def test_fine_tuning_reduces_loss_and_saves_all_model_files(spark, folder, tmp_path):
    train_df = create_small_df(
        spark,
        "label int, comment string",
        [(1, "ok k"), (0, "no k"), (1, ""), (0, None)] * 200,
    )
    config = TrainingConfig(
        n_epochs=2, learning_rate=0.3, batch_size=4, examples_per_task=26, n_copies=8
    )
    output = tmp_path / "tuned"
    framework = Framework(("model.onnx",), LinearNetwork)
    losses = fine_tuning.fine_tune(
        train_df, str(folder), str(output), config, framework
    )
    assert len(losses) == 4 and losses == sorted(losses, reverse=True)
    weights = np.fromfile(output / "model.onnx", np.float32)
    assert weights[~OK] > 1 and weights[~NO] < -1
    assert len(weights) == N_WEIGHTS and not weights[:~K].any()
    assert (output / "bpe.codes").read_text() == (folder / "bpe.codes").read_text()


def test_optimizer_moments_persist_across_steps(spark, folder, tmp_path):
    train_df = create_small_df(spark, "label int, comment string", [(1, "ok")])
    framework = Framework(("model.onnx",), LinearNetwork)
    fine_tuning.fine_tune(
        train_df,
        str(folder),
        str(tmp_path / "tuned"),
        TrainingConfig(2, 0.5, n_copies=2),
        framework,
    )
    grad1, grad2 = 0.5, 1 / (1 + np.exp(3 * 0.5))
    first_moment = (0.9 * grad1 + grad2) / 1.9
    second_moment = (0.999 * grad1**2 + grad2**2) / 1.999
    weights = np.fromfile(tmp_path / "tuned" / "model.onnx", np.float32)
    assert weights[~OK] == pytest.approx(
        0.5 + 0.5 * first_moment / np.sqrt(second_moment), rel=1e-4
    )

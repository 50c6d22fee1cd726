"""Runtime adapters for user-supplied transformers. Each runtime is imported lazily."""

import io
from collections.abc import Mapping
from typing import Protocol

import numpy as np

from tonesift.models.base import ModelError

# Supported network file layouts, in order of preference.
ONNX_LAYOUT = ("model.onnx",)
TORCH_LAYOUT = ("config.json", "model.pth")
NETWORK_LAYOUTS = (ONNX_LAYOUT, TORCH_LAYOUT)


class Network(Protocol):
    def logits(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        """Return two logits per row of a padded batch."""


class TrainableNetwork(Protocol):
    """A network that exposes its weights as a single flat vector."""

    def weights(self) -> np.ndarray:
        """Return the weights the network was loaded with."""

    def gradient(
        self,
        weights: np.ndarray,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the batch's mean cross-entropy loss and its gradient at ``weights``."""

    def export(self, weights: np.ndarray) -> dict[str, bytes]:
        """Serialize the network with ``weights`` as the files of one of the ``NETWORK_LAYOUTS``."""


def open_network(paths: Mapping[str, str]) -> Network:
    """Load a network from ``paths``, which maps the file names in ``NETWORK_LAYOUTS`` to local paths."""
    return (
        OnnxNetwork(paths["model.onnx"])
        if "model.onnx" in paths
        else TorchNetwork(paths)
    )


class OnnxNetwork:
    """An ONNX graph that takes ``input_ids`` and ``attention_mask`` and returns logits as its first output."""

    def __init__(self, path: str):
        import onnxruntime

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            path, options, providers=["CPUExecutionProvider"]
        )
        self._input_names = {
            graph_input.name for graph_input in self._session.get_inputs()
        }
        if not {"input_ids", "attention_mask"} <= self._input_names:
            raise ModelError(f"{path} must take input_ids and attention_mask")

    def logits(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        inputs = {"input_ids": input_ids, "attention_mask": attention_mask}
        if "token_type_ids" in self._input_names:
            inputs["token_type_ids"] = np.zeros_like(input_ids)
        return self._session.run(None, inputs)[0]


class TorchNetwork:
    """A ``transformers`` sequence classifier loaded from a config file and a saved state dict."""

    def __init__(self, paths: Mapping[str, str]):
        try:
            import torch
            import transformers
        except ImportError as error:
            raise ModelError(
                "a model.pth needs the torch and transformers packages"
            ) from error
        self._torch = torch
        config = transformers.AutoConfig.from_pretrained(
            paths["config.json"], num_labels=2
        )
        self._module = transformers.AutoModelForSequenceClassification.from_config(
            config
        )
        self._module.load_state_dict(
            torch.load(paths["model.pth"], map_location="cpu", weights_only=True)
        )

    def logits(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        self._module.eval()
        with self._torch.inference_mode():
            return self._run(
                input_ids=input_ids, attention_mask=attention_mask
            ).logits.numpy()

    def weights(self) -> np.ndarray:
        return self._flat(self._module.parameters())

    def gradient(
        self,
        weights: np.ndarray,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        self._assign(weights)
        self._module.train()
        loss = self._run(
            input_ids=input_ids, attention_mask=attention_mask, labels=labels
        ).loss
        gradients = self._torch.autograd.grad(
            loss, list(self._module.parameters()), materialize_grads=True
        )
        return loss.item(), self._flat(gradients)

    def export(self, weights: np.ndarray) -> dict[str, bytes]:
        self._assign(weights)
        buffer = io.BytesIO()
        self._torch.save(self._module.state_dict(), buffer)
        return {
            "config.json": self._module.config.to_json_string().encode(),
            "model.pth": buffer.getvalue(),
        }

    def _run(self, **arrays: np.ndarray):
        return self._module(
            **{name: self._torch.tensor(array) for name, array in arrays.items()}
        )

    def _assign(self, weights: np.ndarray) -> None:
        self._torch.nn.utils.vector_to_parameters(
            self._torch.tensor(weights), self._module.parameters()
        )

    def _flat(self, tensors) -> np.ndarray:
        return self._torch.cat(
            [tensor.detach().reshape(-1) for tensor in tensors]
        ).numpy()

"""Multimodal fusion network that predicts a price from text and image embeddings.

encoders             optional: pretrained layers for either modality, to be fine-tuned
txt_proj, img_proj   optional: ReLU projections of each modality to a common dimension
gate                 optional: two-way softmax that weights the text and image modalities
norm                 layer normalisation with a per-feature scale and shift
hidden, hidden_2...  ReLU layers, with dropout during training
output               a single linear unit
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NORM_EPSILON = 1e-5
PROJECTIONS = ("txt_proj", "img_proj")
LINEAR = "linear"
RECTIFIED = "rectified"
UNIT_LENGTH = "unit length"


class Layer(NamedTuple):
    name: str
    units: int
    activation: str


@dataclass(frozen=True)
class Architecture:
    txt_width: int
    img_width: int
    projection: int | None = None
    gated: bool = False
    hidden: tuple[int, ...] = (512,)
    encoders: tuple[tuple[Layer, ...], tuple[Layer, ...]] = ((), ())

    @classmethod
    def from_json(cls, config: dict) -> "Architecture":
        encoder_specs = config.get("encoders", cls.encoders)
        encoders = tuple(
            tuple(Layer(*layer) for layer in spec) for spec in encoder_specs
        )
        return cls(**config | {"hidden": tuple(config["hidden"]), "encoders": encoders})

    @property
    def input_width(self) -> int:
        return self.txt_width + self.img_width

    @property
    def is_plain(self) -> bool:
        """Whether the inputs feed directly into layer normalisation."""
        return not (self.projection or self.gated or any(self.encoders))

    @property
    def hidden_layers(self) -> list[str]:
        return [
            "hidden" if i == 0 else f"hidden_{i + 1}" for i in range(len(self.hidden))
        ]

    @property
    def encoder_layers(self) -> list[str]:
        return [layer.name for encoder in self.encoders for layer in encoder]

    @property
    def towers(self) -> list[list[Layer]]:
        """The layers applied to the text and image inputs, respectively, before fusion."""
        return [
            (
                [*encoder, Layer(name, self.projection, RECTIFIED)]
                if self.projection
                else [*encoder]
            )
            for encoder, name in zip(self.encoders, PROJECTIONS)
        ]

    @property
    def tower_widths(self) -> list[int]:
        input_dims = self.txt_width, self.img_width
        return [
            tower[-1].units if tower else dim
            for tower, dim in zip(self.towers, input_dims)
        ]

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """Each layer's weight shape as (units, fan-in), with encoder layers first."""
        shapes = dict.fromkeys(self.encoder_layers)
        for tower, dim in zip(self.towers, (self.txt_width, self.img_width)):
            for layer in tower:
                shapes[layer.name], dim = (layer.units, dim), layer.units
        dim = sum(self.tower_widths)
        if self.gated:
            shapes["gate"] = (2, dim)
        shapes["norm"] = (dim, 1)
        for name, units in zip([*self.hidden_layers, "output"], [*self.hidden, 1]):
            shapes[name], dim = (units, dim), units
        return shapes

    def parameter_count(self, layers: Sequence[str] | None = None) -> int:
        sizes = {
            name: units * (fan_in + 1) for name, (units, fan_in) in self.shapes.items()
        }
        return sum(
            size for name, size in sizes.items() if layers is None or name in layers
        )


def standardise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's mean, population variance and standardised values."""
    mean = rows.mean(axis=1)
    centred = rows - mean[:, None]
    variance = (centred * centred).mean(axis=1)
    centred /= np.sqrt(variance + NORM_EPSILON)[:, None]
    return mean, variance, centred


class Network:
    """A fusion network whose weights and biases are views into one flat parameter vector."""

    def __init__(
        self, architecture: Architecture, parameters: np.ndarray | None = None
    ) -> None:
        if parameters is None:
            parameters = np.zeros(architecture.parameter_count())
        self.architecture = architecture
        self.parameters = parameters
        self.weights, self.biases = {}, {}
        for name, (units, fan_in) in architecture.shapes.items():
            weights, self.biases[name], parameters = np.split(
                parameters, [units * fan_in, units * (fan_in + 1)]
            )
            self.weights[name] = weights.reshape(units, fan_in)

    def __reduce__(self) -> tuple:
        return type(self), (self.architecture, self.parameters)

    @classmethod
    def initial(cls, architecture: Architecture, seed: int) -> "Network":
        network = cls(architecture)
        rng = np.random.default_rng(seed)
        for name, weights in network.weights.items():
            bound = weights.shape[1] ** -0.5
            weights[:] = (
                1 if name == "norm" else rng.uniform(-bound, bound, weights.shape)
            )
        return network

    def linear(self, layer: str, rows: np.ndarray) -> np.ndarray:
        result = rows @ self.weights[layer].T
        result += self.biases[layer]
        return result

    def rectified(self, layer: str, rows: np.ndarray) -> np.ndarray:
        result = self.linear(layer, rows)
        # np.maximum is faster against a vector of zeros than against a scalar zero.
        return np.maximum(result, np.zeros(result.shape[1], result.dtype), out=result)

    def fuse(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Return the concatenated (`joined`) and `fused` features, and any gate weights (`shares`)."""
        if self.architecture.is_plain:
            return {"joined": inputs, "fused": inputs}
        cache, tower_outputs = {}, []
        for tower, x in self._tower_inputs(inputs):
            for name, _, activation in tower:
                x = (self.rectified if activation == RECTIFIED else self.linear)(
                    name, x
                )
                if activation == UNIT_LENGTH:
                    cache[f"{name} length"] = np.linalg.norm(x, axis=1)[:, None].clip(
                        1e-12
                    )
                    x /= cache[f"{name} length"]
                cache[name] = x
            tower_outputs.append(x)
        cache["joined"] = cache["fused"] = np.hstack(tower_outputs)
        if self.architecture.gated:
            logits = self.linear("gate", cache["joined"])
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            cache["shares"] = exp_logits / exp_logits.sum(axis=1, keepdims=True)
            cache["fused"] = self._per_value(cache["shares"])
            cache["fused"] *= cache["joined"]
        return cache

    def forward(
        self,
        inputs: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> dict[str, np.ndarray]:
        """Return all activations for rows of [text, image] features; `output` is the price."""
        cache = self.fuse(inputs)
        _, cache["variance"], cache["standard"] = standardise(cache["fused"])
        x = cache["norm"] = cache["standard"] * self.weights["norm"][:, 0]
        x += self.biases["norm"]
        for layer in self.architecture.hidden_layers:
            x = cache[layer] = self.rectified(layer, x)
            if dropout:
                x *= rng.random(x.shape, np.float32) >= dropout
                x /= 1 - dropout
        cache["output"] = self.linear("output", x)[:, 0]
        return cache

    def gradient(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the gradient of the batch's mean squared error with respect to all parameters."""
        cache = self.forward(inputs, dropout, rng)
        param_grads = Network(self.architecture, np.empty_like(self.parameters))

        def set_param_grads(layer: str, rows: np.ndarray, grad: np.ndarray) -> None:
            np.matmul(grad.T, rows, out=param_grads.weights[layer])
            param_grads.biases[layer][:] = grad.sum(axis=0)

        def backprop(layer: str, rows: np.ndarray, grad: np.ndarray) -> np.ndarray:
            set_param_grads(layer, rows, grad)
            weights = self.weights[layer]
            return grad * weights if len(weights) == 1 else grad @ weights

        grad = (2 / len(labels)) * (cache["output"] - labels)[:, None]
        layers = ["norm", *self.architecture.hidden_layers, "output"]
        for prev_layer, layer in reversed(list(zip(layers, layers[1:]))):
            grad = backprop(layer, cache[prev_layer], grad)
            if prev_layer != "norm":
                grad *= cache[prev_layer] > 0
                grad /= 1 - dropout

        standardised = cache["standard"]
        param_grads.weights["norm"][:, 0] = (grad * standardised).sum(axis=0)
        param_grads.biases["norm"][:] = grad.sum(axis=0)
        if self.architecture.is_plain:
            return param_grads.parameters
        grad *= self.weights["norm"][:, 0]
        grad_projection = (grad * standardised).mean(axis=1, keepdims=True)
        grad -= grad.mean(axis=1, keepdims=True)
        grad -= standardised * grad_projection
        grad /= np.sqrt(cache["variance"] + NORM_EPSILON)[:, None]

        concat = cache["joined"]
        txt_dim = self.architecture.tower_widths[0]
        if self.architecture.gated:
            probs = cache["shares"]
            scaled = probs * np.add.reduceat(grad * concat, [0, txt_dim], axis=1)
            gate_grad = backprop(
                "gate", concat, scaled - probs * scaled.sum(axis=1, keepdims=True)
            )
            grad *= self._per_value(probs)
            grad += gate_grad

        for (tower, rows), grad in zip(
            self._tower_inputs(inputs), np.hsplit(grad, [txt_dim])
        ):
            activations = [rows, *(cache[layer.name] for layer in tower)]
            for (name, _, activation), x, y in reversed(
                list(zip(tower, activations, activations[1:]))
            ):
                if activation == RECTIFIED:
                    grad = grad * (y > 0)
                elif activation == UNIT_LENGTH:
                    grad_projection = (grad * y).sum(axis=1, keepdims=True)
                    grad = (grad - y * grad_projection) / cache[f"{name} length"]
                if x is rows:
                    set_param_grads(name, x, grad)
                else:
                    grad = backprop(name, x, grad)
        return param_grads.parameters

    def _tower_inputs(self, inputs: np.ndarray) -> list[tuple[list[Layer], np.ndarray]]:
        return list(
            zip(
                self.architecture.towers,
                np.hsplit(inputs, [self.architecture.txt_width]),
            )
        )

    def _per_value(self, gate_weights: np.ndarray) -> np.ndarray:
        return gate_weights.repeat(self.architecture.tower_widths, axis=1)

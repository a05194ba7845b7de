"""A small U-Net (Ronneberger, Fischer and Brox, 2015) with its weights stored in a flat vector.

Batches have shape (batch, height, width, channels). Each layer returns its output and a backward
function that maps the output gradient to the input gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

Backward = Callable[[np.ndarray], np.ndarray]
Kernels = Iterator[tuple[np.ndarray, np.ndarray]]

# Grayscale values vary by about 0.1 around the image mean; this brings them to unit scale.
_INPUT_GAIN = 10


@dataclass(frozen=True)
class UNet:
    """A U-Net for ``size``-pixel tiles with ``depth`` pooling levels and ``filters`` channels, doubled per level."""

    size: int = 32
    depth: int = 2
    filters: int = 8

    def __post_init__(self):
        if self.size % 2**self.depth:
            raise ValueError("size must be divisible by 2 ** depth")

    def _shapes(self) -> list[tuple[int, int]]:
        """Return kernel matrix shapes in forward order, with one row per 3x3 patch input plus a bias row."""

        def level_channels(n_in: int, n_out: int, depth: int) -> list[tuple[int, int]]:
            rest = (
                [
                    *level_channels(n_out, 2 * n_out, depth - 1),
                    (3 * n_out, n_out),
                    (n_out, n_out),
                ]
                if depth
                else []
            )
            return [(n_in, n_out), (n_out, n_out), *rest]

        channels = [*level_channels(1, self.filters, self.depth), (self.filters, 1)]
        return [(9 * n_in + 1, n_out) for n_in, n_out in channels]

    def _kernels(self, flat: np.ndarray) -> list[np.ndarray]:
        offsets = np.cumsum([rows * columns for rows, columns in self._shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, offsets), self._shapes())
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return He-normal weights, with the output layer biased to predict nearly every pixel as clean."""
        rng = np.random.default_rng(seed)
        kernels = [
            rng.normal(0, np.sqrt(2 / rows), (rows, columns))
            for rows, columns in self._shapes()
        ]
        for kernel in kernels:
            kernel[-1] = 0
        kernels[-1] *= 0.1
        kernels[-1][-1] = -4
        return np.concatenate([kernel.ravel() for kernel in kernels]).astype(np.float32)

    def _logits(
        self, weights: np.ndarray, images: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """Return per-pixel logits and a backward function that maps their gradient to the weight gradient."""
        grad_weights = np.zeros_like(weights)
        kernels = zip(self._kernels(weights), self._kernels(grad_weights))
        features, features_backward = _forward_level(
            _INPUT_GAIN * images[..., None].astype(weights.dtype), kernels, self.depth
        )
        logits, logits_backward = _convolve(features, *next(kernels))

        def backward(grad_logits: np.ndarray) -> np.ndarray:
            features_backward(
                logits_backward(grad_logits[..., None].astype(weights.dtype))
            )
            return grad_weights

        return logits[..., 0], backward

    def predict(self, weights: np.ndarray, images: np.ndarray) -> np.ndarray:
        """Predict defect probabilities for mean-centred grayscale images of shape (batch, height, width)."""
        return _sigmoid(self._logits(weights, images)[0])

    def loss(
        self,
        weights: np.ndarray,
        images: np.ndarray,
        masks: np.ndarray,
        sample_weights: np.ndarray | int = 1,
    ) -> tuple:
        """Return a batch's Dice loss plus mean cross-entropy, weighted by ``sample_weights``, and its gradient.

        With Dice loss alone, the gradient nearly vanishes when every pixel is predicted clean, and training stalls.
        """
        logits, backward = self._logits(weights, images)
        p = _sigmoid(logits)
        numerator = 2 * np.sum(sample_weights * masks * p) + 1
        denominator = np.sum(sample_weights * (masks + p)) + 1
        cross_entropy = np.mean(
            sample_weights * (np.logaddexp(0, logits) - masks * logits)
        )
        grad_logits = (numerator / denominator - 2 * masks) / denominator * p * (
            1 - p
        ) + (p - masks) / masks.size
        return 1 - numerator / denominator + cross_entropy, backward(
            sample_weights * grad_logits
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_patches(x: np.ndarray) -> np.ndarray:
    """Extract the 3x3 patch around each pixel (im2col). Three adjacent pixels are copied as one item for speed."""
    batch_size, height, width, channels = x.shape
    padded = np.zeros((batch_size, height + 2, width + 2, channels), x.dtype)
    padded[:, 1:-1, 1:-1] = x
    strides = *padded.strides[:3], padded.strides[1]
    patch_rows = np.ndarray(
        (batch_size, height, width, 3),
        f"V{3 * channels * x.itemsize}",
        padded,
        strides=strides,
    )
    return patch_rows.copy().view(x.dtype).reshape(-1, 9 * channels)


def _convolve(
    x: np.ndarray, kernel: np.ndarray, grad_kernel: np.ndarray
) -> tuple[np.ndarray, Backward]:
    patches = _extract_patches(x)

    def backward(grad_output: np.ndarray) -> np.ndarray:
        grad_flat = grad_output.reshape(len(patches), -1)
        grad_kernel[:-1], grad_kernel[-1] = patches.T @ grad_flat, grad_flat.sum(axis=0)
        flipped_kernel = (
            kernel[:-1].reshape(9, x.shape[-1], -1)[::-1].mT.reshape(-1, x.shape[-1])
        )
        return (_extract_patches(grad_output) @ flipped_kernel).reshape(x.shape)

    return (patches @ kernel[:-1] + kernel[-1]).reshape(*x.shape[:-1], -1), backward


def _conv_block(x: np.ndarray, kernels: Kernels) -> tuple[np.ndarray, Backward]:
    """Apply two convolutions, each followed by a ReLU."""
    conv1, conv1_backward = _convolve(x, *next(kernels))
    conv2, conv2_backward = _convolve(np.maximum(conv1, 0), *next(kernels))
    return np.maximum(conv2, 0), lambda grad: conv1_backward(
        conv2_backward(grad * (conv2 > 0)) * (conv1 > 0)
    )


def _forward_level(
    x: np.ndarray, kernels: Kernels, depth: int
) -> tuple[np.ndarray, Backward]:
    """Run one U-Net level: encoder block, max pooling, deeper levels, then a decoder block with a skip connection."""
    skip, encoder_backward = _conv_block(x, kernels)
    if not depth:
        return skip, encoder_backward
    row_pooled = np.maximum(skip[:, ::2], skip[:, 1::2])
    pooled = np.maximum(row_pooled[:, :, ::2], row_pooled[:, :, 1::2])
    inner, inner_backward = _forward_level(pooled, kernels, depth - 1)
    output, decoder_backward = _conv_block(
        np.concatenate([skip, _upsample(inner)], axis=-1), kernels
    )

    def backward(grad_output: np.ndarray) -> np.ndarray:
        grad_skip, grad_upsampled = np.split(
            decoder_backward(grad_output), [skip.shape[-1]], axis=-1
        )
        grad_from_inner = _upsample(
            inner_backward(_reshape_to_pool_windows(grad_upsampled).sum(axis=(2, 4)))
        )
        return encoder_backward(
            grad_skip + grad_from_inner * (skip == _upsample(pooled))
        )

    return output, backward


def _reshape_to_pool_windows(x: np.ndarray) -> np.ndarray:
    return x.reshape(len(x), x.shape[1] // 2, 2, x.shape[2] // 2, 2, -1)


def _upsample(x: np.ndarray) -> np.ndarray:
    return x.repeat(2, axis=1).repeat(2, axis=2)

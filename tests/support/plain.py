"""Slow, single-process reference implementations, written from the definitions and sharing no code with the library."""

import functools
import json
import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

CLASS_NAMES = "ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789@#$&"
LABELS = {name: label for label, name in enumerate(CLASS_NAMES)} | {"0": 14}
METRICS = ("accuracy", "loss", "macro_precision", "macro_recall", "f1")


@functools.cache
def table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group_rows(rows, *columns):
    """Group rows by the given columns and return the groups sorted by key."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(row[column] for column in columns)
                if len(columns) > 1
                else row[columns[0]]
            )
        ].append(row)
    return dict(sorted(groups.items()))


def checksum(pixels):
    return sum(j * int(pixel) for j, pixel in enumerate(pixels, start=1))


def cubic_kernel(x):
    x = abs(x)
    return (
        1.5 * x**3 - 2.5 * x**2 + 1
        if x < 1
        else -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0
    )


def resize(image, width, height):
    """Resize an image with fixed-point bicubic interpolation, one output row or column at a time."""
    image = np.asarray(image).clip(0, 255).astype(np.int64)
    for axis, size in ((1, width), (0, height)):
        scale, lines = image.shape[axis] / size, []
        for out_index in range(size):
            raw_weights = [
                cubic_kernel((i + 0.5 - (out_index + 0.5) * scale) / max(scale, 1))
                for i in range(image.shape[axis])
            ]
            weights = np.rint(
                np.array(raw_weights) / sum(raw_weights) * 2**22
            ).astype(np.int64)
            lines.append((np.tensordot(weights, image, (0, axis)) + 2**21) >> 22)
        image = np.stack(lines, axis).clip(0, 255)
    return image


def to_grey_sample(image):
    if image.shape[2] == 3:
        image = (
            19595 * image[:, :, :1]
            + 38470 * image[:, :, 1:2]
            + 7471 * image[:, :, 2:]
            + 32768
        ) // 65536
    return (
        (image if image.shape[:2] == (32, 32) else resize(image, 32, 32))
        .ravel()
        .tolist()
    )


def build_contact_sheet(tiles):
    if len(tiles) == 1:
        return np.reshape(tiles[0], (32, 32))
    n_columns = min(5, len(tiles))
    canvas = np.zeros(
        (34 * math.ceil(len(tiles) / n_columns) + 2, 34 * n_columns + 2), int
    )
    for k, tile in enumerate(tiles):
        top = 34 * (k // n_columns) + 2
        left = 34 * (k % n_columns) + 2
        canvas[top : top + 32, left : left + 32] = np.reshape(tile, (32, 32))
    return canvas


def parse_line(line):
    """Parse a JSON line into records, or return ``None`` if it is malformed."""
    try:
        records = list(json.loads(line, parse_int=float).values())
        is_numeric = all(
            value is None or isinstance(value, float)
            for record in records
            for value in record.values()
        )
    except (TypeError, ValueError, AttributeError):
        return None
    return records if is_numeric else None


def sample_defect(fields):
    *features, label = fields.values() or [None]
    if list(fields)[-1:] != ["label"]:
        return "label_not_last"
    if len(features) != 1024:
        return "bad_count"
    if not all(x is not None and math.isfinite(x) for x in features):
        return "bad_feature"
    return None if label in range(39) else "bad_label"


def window_start(event_time):
    return datetime.fromtimestamp(math.floor(event_time.timestamp()) // 4 * 4, UTC)


def parse_valid_samples(lines, split=None):
    """Parse message lines and return the valid samples in arrival order."""
    samples = []
    for line in sorted(lines, key=lambda row: (row["received_at"], row["message_id"])):
        for pos, fields in enumerate(
            parse_line(line["line"]) or [] if split in (None, line["split"]) else []
        ):
            if not sample_defect(fields):
                features = np.array(list(fields.values())[:-1])
                sample = {
                    "pos": pos,
                    "label": int(fields["label"]),
                    "window_start": window_start(line["received_at"]),
                }
                sample |= {
                    "input": (features - 0.5) / 0.5,
                    "pixels": np.floor(255 * features + 0.5).clip(0, 255),
                }
                samples.append(line | sample | {"features": features})
    return samples


def with_input(sample):
    return sample | {"input": (np.array(sample["pixels"]) / 255 - 0.5) / 0.5}


def filter_scorable_samples(rows):
    def is_scorable(pixels):
        return (
            len(pixels or []) == 1024
            and None not in pixels
            and min(pixels) >= 0
            and max(pixels) <= 255
        )

    return [
        with_input(row)
        for row in sorted(rows, key=lambda row: row["sample_id"])
        if is_scorable(row["pixels"])
    ]


def read_valid_samples(data_dir, split):
    rows = [
        row
        for row in table(data_dir, "glyph_samples")
        if row["split"] == split and row["label"] in range(39)
    ]
    return filter_scorable_samples(rows)


def read_checkpoint(data_dir, model_name, tag):
    rows = group_rows(table(data_dir, "model_weights"), "model_name", "tag")[
        model_name, tag
    ]
    return {row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in rows}


def convolve(x, weight, bias):
    """Apply a 3x3 convolution to NCHW input, one kernel offset at a time. Return the output and backward function."""
    size = x.shape[2]
    padded = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    windows = {
        (i, j): np.s_[:, :, i : i + size, j : j + size]
        for i in range(3)
        for j in range(3)
    }
    einsum = functools.partial(np.einsum, optimize=True)

    def backward(grad_output):
        grad_input = np.zeros_like(padded)
        grad_weight = np.zeros_like(weight)
        for (i, j), window in windows.items():
            grad_input[window] += einsum(
                "noyx,oc->ncyx", grad_output, weight[:, :, i, j]
            )
            grad_weight[:, :, i, j] = einsum(
                "noyx,ncyx->oc", grad_output, padded[window]
            )
        return grad_input[windows[1, 1]], grad_weight, grad_output.sum(axis=(0, 2, 3))

    terms = (
        einsum("ncyx,oc->noyx", padded[window], weight[:, :, i, j])
        for (i, j), window in windows.items()
    )
    return sum(terms) + bias[:, None, None], backward


def pool(x):
    corners = [np.s_[:, :, i::2, j::2] for i in range(2) for j in range(2)]
    values = np.stack([x[corner] for corner in corners])

    def backward(grad_output):
        grad_input = np.zeros_like(x)
        for k, corner in enumerate(corners):
            grad_input[corner] = grad_output * (values.argmax(axis=0) == k)
        return (grad_input,)

    return values.max(axis=0), backward


def relu(x):
    return np.maximum(x, 0), lambda grad: (grad * (x > 0),)


def dense(x, weight, bias):
    flat = x.reshape(len(x), -1)
    return flat @ weight.T + bias, lambda grad: (
        (grad @ weight).reshape(x.shape),
        grad.T @ flat,
        grad.sum(axis=0),
    )


def forward(weights, inputs):
    """Return the logits and a backward function that maps logit gradients to parameter gradients."""
    layers = [(dense, "fc")]
    if "fc.weight" not in weights:
        layers = [
            (convolve, "conv1"),
            (relu, ""),
            (pool, ""),
            (convolve, "conv2"),
            (relu, ""),
            (pool, ""),
        ]
        layers += [(dense, "fc1"), (relu, ""), (dense, "fc2")]
    x = np.reshape(inputs, (len(inputs), 1, math.isqrt(len(inputs[0])), -1))
    tape = []
    for layer, name in layers:
        param_names = [f"{name}.weight", f"{name}.bias"] if name else []
        x, layer_backward = layer(
            x, *(weights[param_name] for param_name in param_names)
        )
        tape.append((layer_backward, param_names))

    def backward(grad):
        grads = {}
        for layer_backward, param_names in reversed(tape):
            grad, *param_grads = layer_backward(grad)
            grads.update(zip(param_names, param_grads))
        return grads

    return x, backward


def score(weights, samples):
    """Return each sample with its logits, prediction, confidence and loss (``None`` without a valid label)."""
    scored = []
    for start in range(0, len(samples), 64):
        batch = samples[start : start + 64]
        for sample, logits in zip(
            batch, forward(weights, [sample["input"] for sample in batch])[0]
        ):
            log_sum_exp = np.logaddexp.reduce(logits)
            prediction = int(logits.argmax())
            loss = (
                log_sum_exp - logits[sample["label"]]
                if sample.get("label") in range(len(logits))
                else None
            )
            prediction_fields = {
                "predicted_class": CLASS_NAMES[prediction],
                "top_logit": logits[prediction],
                "confidence": math.exp(logits[prediction] - log_sum_exp),
            }
            scored.append(
                sample
                | {"logits": logits.tolist(), "prediction": prediction, "loss": loss}
                | prediction_fields
            )
    return scored


def gradient(weights, samples):
    mean_grads = {name: np.zeros_like(tensor) for name, tensor in weights.items()}
    for start in range(0, len(samples), 64):
        batch = samples[start : start + 64]
        logits, backward = forward(weights, [sample["input"] for sample in batch])
        one_hot = np.eye(logits.shape[1])[[sample["label"] for sample in batch]]
        for name, grad in backward(
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - one_hot
        ).items():
            mean_grads[name] += grad / len(samples)
    return mean_grads


def metrics(scored):
    labels, predictions = (
        [row[column] for row in scored] for column in ("label", "prediction")
    )
    correct = [
        label for label, prediction in zip(labels, predictions) if label == prediction
    ]
    precision, recall = (
        np.mean(
            [
                correct.count(c) / max(class_ids.count(c), 1)
                for c in {*labels, *predictions}
            ]
        )
        for class_ids in (predictions, labels)
    )
    return {
        "n": len(scored),
        "accuracy": len(correct) / len(scored),
        "loss": np.mean([row["loss"] for row in scored]),
        "macro_precision": precision,
        "macro_recall": recall,
        "f1": 2 * precision * recall / (precision + recall) if correct else 0.0,
    }


def l2_norm(tensors):
    return math.sqrt(sum((tensor**2).sum() for tensor in tensors))


class Training:
    """Run one Adam step per batch from the ``start`` weights, recording a history row for each step."""

    def __init__(self, start, batches, learning_rate=0.001):
        self.weights = dict(start)
        self.m = dict.fromkeys(start, 0)
        self.v = dict.fromkeys(start, 0)
        self.history, self.predictions = [], []
        for step, batch in enumerate(batches, start=1):
            scored = [row | {"step": step} for row in score(self.weights, batch)]
            for name, grad in gradient(self.weights, batch).items():
                self.m[name] = 0.9 * self.m[name] + 0.1 * grad
                self.v[name] = 0.999 * self.v[name] + 0.001 * grad**2
                update = (
                    learning_rate
                    * (self.m[name] / (1 - 0.9**step))
                    / (np.sqrt(self.v[name] / (1 - 0.999**step)) + 1e-8)
                )
                self.weights[name] = self.weights[name] - update
            row = {
                "step": step,
                "window_start": batch[0].get("window_start"),
                **metrics(scored),
            }
            self.history.append(row)
            self.predictions += scored
            row["weight_norm"] = l2_norm(self.weights.values())
            row["weight_shift"] = l2_norm(
                self.weights[name] - start[name] for name in start
            )
            for name in METRICS:
                row[f"smooth_{name.removeprefix('macro_')}"] = np.mean(
                    [entry[name] for entry in self.history]
                )


def train_by_window(start, samples):
    return Training(start, group_rows(samples, "window_start").values())


def train_by_feed(start, samples):
    summaries = []
    for feed_id, feed_samples in group_rows(samples, "feed_id").items():
        last_step = train_by_window(start, feed_samples).history[-1]
        summaries.append(
            last_step
            | {"feed_id": feed_id, "n_steps": last_step["step"], "n": len(feed_samples)}
        )
    return summaries


def get_latest_changes(changes):
    sorted_changes = sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    )
    return {change["path"]: change for change in sorted_changes}


def evaluation_steps(scored, total_batches):
    steps = []
    for step, (start, window_samples) in enumerate(
        group_rows(scored, "window_start").items(), start=1
    ):
        steps.append({"step": step, "window_start": start, **metrics(window_samples)})
        for name in METRICS:
            steps[-1][f"test_{name.removeprefix('macro_')}"] = sum(
                row[name] for row in steps
            ) / (total_batches or step)
    return steps


def previews(samples):
    rows = []
    for start, window_samples in group_rows(samples, "window_start").items():
        end = start + timedelta(seconds=4)
        for idx, sample in enumerate(window_samples):
            timestamp = f"{end:%F %T}"
            metadata = {
                "file_name": f"train_image_{timestamp}_{idx}.png",
                "caption": f"Training Image {idx} | Batch {timestamp}",
            }
            rows.append(
                sample
                | metadata
                | {
                    "batch_time": end,
                    "idx": idx,
                    "checksum": checksum(sample["pixels"]),
                }
            )
    return rows


def galleries(scored):
    latest_by_class = {}
    for (prediction, start), samples in group_rows(
        scored, "prediction", "window_start"
    ).items():
        gallery_samples, class_name = samples[:10], CLASS_NAMES[prediction]
        contact_sheet = build_contact_sheet(
            [sample["pixels"] for sample in gallery_samples]
        )
        class_slug = {"@": "at", "#": "hash", "$": "dollar", "&": "and"}.get(
            class_name, class_name
        )
        latest_by_class[prediction] = {
            "prediction": prediction,
            "window_start": start,
            "n": len(gallery_samples),
            "title": f"Predicted: {class_name} | True: {[CLASS_NAMES[sample['label']] for sample in gallery_samples]}",
            "file_name": f"predicted_class_{class_slug}.png",
            "height": contact_sheet.shape[0],
            "width": contact_sheet.shape[1],
            "checksum": checksum(contact_sheet.ravel()),
        }
    return list(latest_by_class.values())

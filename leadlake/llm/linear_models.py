"""Linear SVM and logistic regression for training sets that fit in memory."""

import numpy as np


def fit_svm(
    features: np.ndarray, signed_labels: np.ndarray, cost: float, max_iter: int = 60
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize `|weights|^2 / 2 + cost * sum(hinge_loss^2) / 2` with Newton's method."""
    model = np.zeros(features.shape[1] + 1)
    l2_penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def compute_loss(model: np.ndarray) -> tuple[np.ndarray, float]:
        hinge_losses = np.maximum(
            0,
            1 - signed_labels * (features @ model[:-1].astype(np.float32) + model[-1]),
        )
        return hinge_losses, l2_penalty @ model**2 + cost * hinge_losses @ hinge_losses

    hinge_losses, loss = compute_loss(model)
    for _ in range(max_iter):
        gradient = l2_penalty * model
        hessian = np.diag(l2_penalty)
        support_indices = np.flatnonzero(hinge_losses)
        for batch_indices in np.array_split(
            support_indices, len(support_indices) // 8192 + 1
        ):
            inputs = np.column_stack(
                [features[batch_indices], np.ones(len(batch_indices))]
            )
            gradient -= (
                cost
                * (signed_labels[batch_indices] * hinge_losses[batch_indices])
                @ inputs
            )
            hessian += cost * (inputs.T @ inputs)
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss
        while (trial := compute_loss(model - step))[1] > prev_loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        model, (hinge_losses, loss) = model - step, trial
        if prev_loss - loss <= 1e-5 * prev_loss:
            break
    return model[:-1], float(model[-1])


def predict_logistic(features: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Return each row's probability of label 1. `model` holds one weight per feature, followed by the intercept."""
    return 0.5 + 0.5 * np.tanh(((features * model[:-1]).sum(axis=1) + model[-1]) / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
    n_iter: int = 30,
) -> np.ndarray:
    """Fit a weighted logistic regression with non-negative feature coefficients using Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    while True:
        model = np.zeros(inputs.shape[1])
        for _ in range(n_iter):
            probs = predict_logistic(features, model)
            hessian = inputs.T * (
                sample_weights * probs * (1 - probs)
            ) @ inputs + l2_penalty * np.eye(len(model))
            model -= np.linalg.solve(
                hessian,
                inputs.T @ (sample_weights * (probs - labels)) + l2_penalty * model,
            )
        if model[:-1].min() >= 0:
            return model
        inputs[:, model[:-1].argmin()] = 0

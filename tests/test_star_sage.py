"""Hand-written gradients of the star-graph model against finite differences."""

import numpy as np
from relgraph.models.numeric import gelu


def test_gelu_matches_known_values():
    assert abs(gelu(np.array([1.0]))[0] - 0.8413447460685429) < 1e-6
    assert abs(gelu(np.array([-1.0]))[0] + 0.15865525393145707) < 1e-6

"""A squared-error regression tree of unlimited depth, stored in DataFrames.

An unpruned tree has about as many leaves as training rows, so it cannot be collected to the driver
like MLlib's trees, which are also limited to depth 30. Nodes with too many points for one task form
the *trunk* and are split level by level with Spark aggregations. Each node that is small enough
becomes the root of a *branch*, a subtree built by a single task. Scoring routes rows through the
trunk, then evaluates each branch within a task. The trunk/branch cutoff does not affect the
fitted tree.
"""

from slopewise.models.tree.estimator import RegressionTree
from slopewise.models.tree.model import TreeModel

__all__ = ["RegressionTree", "TreeModel"]

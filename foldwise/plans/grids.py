"""Hyperparameter grids for the studies. Candidates are numbered in grid order, and ties go to the first one."""

from foldwise.models.forest.classifier import RandomForest
from foldwise.models.knn import NeighborVote
from foldwise.models.linear import LinearSvm, Logistic

# Grids for the main comparison of the four model families.
FINE_LOGISTIC_GRID = Logistic.grid(
    c=[step / 100 for step in range(1, 16)], penalty=["l2", "l1"]
)
WIDE_SVM_GRID = LinearSvm.grid(c=[0.01, 0.1, 1.0, 10.0, 100.0])
LARGE_K_KNN_GRID = NeighborVote.grid(
    metric=["manhattan", "euclidean"],
    k=range(15, 40, 2),
    weights=["distance", "uniform"],
)
SHALLOW_FOREST_GRID = RandomForest.grid(
    max_depth=[3, 5, 8], min_leaf=[2, 5, 10], min_split=[5, 10, 20], trees=[50, 100]
)

# Grids for the lightweight comparison, which reuses the SVM and random forest grids above.
LIGHT_LOGISTIC_GRID = Logistic.grid(
    c=[0.01, 0.1, 1.0, 10.0, 100.0], penalty=["l2", "l1", "none"]
)
LIGHT_KNN_GRID = NeighborVote.grid(k=[3, 5, 7, 15, 20], weights=["uniform", "distance"])

# Grids for the single-family studies.
WIDE_LOGISTIC_GRID = Logistic.grid(
    c=[0.01, 0.1, 1.0, 10.0, 100.0], penalty=["l1", "l2"]
)
NARROW_SVM_GRID = LinearSvm.grid(c=[0.1, 1.0, 10.0])
SMALL_K_KNN_GRID = NeighborVote.grid(
    metric=["euclidean", "manhattan"],
    k=[3, 5, 7, 9, 11, 15, 21],
    weights=["uniform", "distance"],
)
ODD_K_KNN_GRID = NeighborVote.grid(
    metric=["euclidean", "manhattan"],
    k=range(3, 22, 2),
    weights=["uniform", "distance"],
)
DEEP_FOREST_GRID = RandomForest.grid(
    max_depth=[10, 20, 30], min_leaf=[1, 3], min_split=[2, 5], trees=[100, 200]
)
EXTENDED_DEEP_FOREST_GRID = RandomForest.grid(
    max_depth=[10, 20, 30],
    min_leaf=[1, 3],
    min_split=[2, 5],
    trees=[5, 10, 50, 100, 200],
)

# Full regularization path: the fine grid followed by the unpenalized model.
LOGISTIC_PATH = (*FINE_LOGISTIC_GRID, Logistic(1.0, "none"))
# Fixed model configurations for training on large tables.
DEFAULT_LOGISTIC = Logistic(0.1, "l2")
DEFAULT_SVM = LinearSvm(1.0)
DEFAULT_KNN = NeighborVote("euclidean", 15, "uniform")
DEFAULT_FOREST = RandomForest(max_depth=8, min_leaf=5, min_split=20, trees=100)
FULL_DEPTH_FOREST = RandomForest(trees=50)

"""Models that are immutable once fitted: scalers, category maps, segments and classifiers."""

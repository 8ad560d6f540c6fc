"""Operations for preparing language-model training data from large document tables."""

"""Text corpus preprocessing for language model training. The rest of the library does not import this package."""

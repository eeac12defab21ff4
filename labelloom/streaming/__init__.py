"""Tables updated incrementally from streams of annotations, images, model outputs and validation results."""

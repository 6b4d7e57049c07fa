"""Jobs expressed as DataFrame plans, one module per layer or report."""

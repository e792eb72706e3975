"""Town demographics and the child care demand estimates derived from them."""

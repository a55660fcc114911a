"""Reports implemented as DataFrame transformations. Output rows are unordered unless they include a rank column."""

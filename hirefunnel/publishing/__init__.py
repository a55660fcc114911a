"""Public exports from the private store. Each selects its columns explicitly, so new private columns cannot leak."""

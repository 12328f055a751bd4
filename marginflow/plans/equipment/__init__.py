"""Cold drink operations: cost allocation and productivity of coolers and vending machines."""

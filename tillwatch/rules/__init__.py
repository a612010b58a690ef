"""The four fraud detection rules, their variants, and the fraud report built from them."""

-- One text card per race with its first three finishers.
{{race_cards_fragment}}

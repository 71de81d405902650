from starsift.llm.cli import main

main()

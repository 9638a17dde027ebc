from formline.cli import main
from formline.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
